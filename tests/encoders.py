"""Test doubles for a pretrained sentence embedding model."""

from pathlib import Path

import numpy as np

from drivelake.search.encoders import SentenceModelEncoder


def make_char_count_encoder(
    size: int = 384, journal: Path | None = None
) -> SentenceModelEncoder:
    """Return an encoder that embeds texts as character counts and logs each input to ``journal``, if given."""

    class FakeModel:
        def encode(self, texts: list[str], batch_size: int) -> np.ndarray:
            if journal:
                with journal.open("a") as file:
                    file.write("".join(f"{text}\n" for text in texts))
            return np.array(
                [
                    np.bincount([0, *(ord(c) % size for c in text)], minlength=size)
                    for text in texts
                ]
            )

    return SentenceModelEncoder("letters", load=lambda name: FakeModel())
