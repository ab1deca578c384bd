"""Load the public SentencePiece vocabulary shared by several operators. It is read only on the driver."""

import os

from sentencepiece import SentencePieceProcessor

# The character SentencePiece uses to represent a space.
WORD_START = "▁"


def load_model(model_path: str | None = None) -> SentencePieceProcessor:
    """Load a SentencePiece model, defaulting to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory."""
    path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return SentencePieceProcessor(model_file=path)


def get_text_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its id, in id order, with ``WORD_START`` replaced by a space."""
    special_predicates = (model.is_control, model.is_unknown, model.is_byte)
    return {
        model.id_to_piece(piece_id).replace(WORD_START, " "): piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_predicates)
    }


def get_common_words(model: SentencePieceProcessor) -> list[str]:
    """Return the word-initial pieces made of ASCII letters, lowercased and deduplicated, most frequent first."""
    word_initial_pieces = (
        piece[1:] for piece in get_text_pieces(model) if piece.startswith(" ")
    )
    return list(
        dict.fromkeys(
            word.lower()
            for word in word_initial_pieces
            if word.isascii() and word.isalpha()
        )
    )
