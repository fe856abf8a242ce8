"""Language identification by compression.

Every language has a raw-content zstandard dictionary: plain text of that
language.  A text is cut into blocks, every block is compressed with every
dictionary, and the language whose dictionary needs the fewest bytes for the
whole text wins.  A text that two dictionaries compress almost equally well is
rejected as undecided.

Fitting reads a bounded sample of labelled text per language
(``DICTIONARY_BYTES``).  Prediction is one column over whole texts: one pass,
no shuffle, and the columns of the table stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.batches import once_per_worker
from carrierlake.llm.samples import distinct_texts

# Bytes of text in a language's dictionary, and the most that one text gives to it.
DICTIONARY_BYTES = 64 * 1024
PIECE_BYTES = 512
# Texts are compressed in blocks, so that a long text cannot become its own dictionary.
BLOCK_BYTES = 4096
# A text is rejected if the best language saves less than this share of the next one's bytes.
NARROW_MARGIN = 0.002

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def fit_dictionaries(labelled: DataFrame, text_column: str = "text",
                     language_column: str = "lang") -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of ``labelled``.

    The sample is one piece from each of ``DICTIONARY_BYTES / PIECE_BYTES``
    different texts of a language, whatever the order of the rows and the
    number of copies.  Where in its text a piece starts follows from the text's
    hash, so all parts of texts are drawn on alike.  Rows without a text or a
    language are left out; a table without any gives no language.
    """
    text, language = F.col(text_column), F.col(language_column)
    start = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - (PIECE_BYTES - 1))).cast("int") + 1
    drawn = labelled.where(text.isNotNull() & language.isNotNull() & (F.length(text) > 0)).select(
        language.cast("string").alias("label"), F.substring(text, start, F.lit(PIECE_BYTES)).alias("text"))
    pieces: dict[str, list[bytes]] = {}
    for row in distinct_texts(drawn.select("label", F.xxhash64("text").alias("hash")), drawn.select("text"),
                              DICTIONARY_BYTES // PIECE_BYTES):
        pieces.setdefault(row["label"], []).append(plain(row["text"]))
    return {name: b"".join(texts)[:DICTIONARY_BYTES] for name, texts in pieces.items()}


def plain(text: str) -> bytes:
    """Lower-case UTF-8 without ASCII signs and digits, which say nothing of the language.

    A space on either side lets the first and last word match like any other.
    """
    return b" " + text.lower().encode().translate(None, _NO_LETTERS) + b" "


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=16, chain_log=16, search_log=6,
        target_length=64, write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Identifier:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = [_compressor(dictionaries[name]) for name in self.languages]

    def sizes(self, text: str) -> np.ndarray:
        data = plain(text)
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], np.float64)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a confidence from 0 to 1, and whether the margin is wide enough."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        gaps = (sizes - sizes[best]) / sizes[best]
        others = np.delete(gaps, best)
        margin = others.min() / (1 + others.min()) if len(others) else 1.0
        return self.languages[best], float(1 / np.exp(-100 * gaps).sum()), bool(margin >= NARROW_MARGIN)


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``struct<language string, score double, decided boolean>`` for every text.

    ``language`` is one of the fitted languages, or ``und`` with score 0 if the
    text is null or has no letter.  ``decided`` is false for those and for
    texts whose two best languages are too close.  Equal texts get equal
    results, and an empty table stays empty.
    """
    key = uuid.uuid4().hex

    @F.pandas_udf("language string, score double, decided boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = once_per_worker(key, lambda: Identifier(dictionaries))
        for texts in batches:
            yield pd.DataFrame([identifier.identify(t) for t in texts], columns=["language", "score", "decided"])

    return identify(text)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is decided, with the columns of ``docs`` unchanged."""
    return docs.where(identify_language(F.col(text_column), dictionaries)["decided"])
