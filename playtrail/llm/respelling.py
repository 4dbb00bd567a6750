"""Spelling correction for document text, based on groups of spelling variants."""

import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    DOCUMENT_KEY,
    add_computed_columns,
    join_on_document_key,
    document_key_columns,
    stored,
    text_bytes,
)
from playtrail.llm.spelling import LETTER_PATTERN, MIN_LENGTH, extract_words
from playtrail.operators.joins import skew_join

# Many valid words are one edit away from a more frequent word, but few are this many times rarer.
MIN_FREQUENCY_RATIO = 50

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def find_likely_typos(
    variants: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Map each ``word`` from ``group_variants`` to a ``correction``: its form, if at least ``min_ratio`` times as frequent."""
    return variants.filter(F.col("form_n") >= min_ratio * F.col("n")).select(
        "word", F.col("form").alias("correction")
    )


def correct_spelling(
    docs: DataFrame, corrections: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Replace whole words with their ``correction``, adding the ``respelled`` text and the ``n_respelled`` count.

    Words are tokenized as in ``extract_words``. Uppercase and capitalized words keep their case, and all other
    text is unchanged. Corrections are not chained, and if a word has several, the first in sort order is used.
    Corrections are joined rather than broadcast, so each task receives only those its documents need.

    Null or empty text is unchanged, and long text is not truncated. All rows are preserved, including duplicates
    and rows with a null id. Input columns are preserved unless an output column has the same name. Empty input
    gives an empty result.
    """
    deduped_corrections = (
        corrections.filter("word != correction")
        .groupBy("word")
        .agg(F.min("correction").alias("correction"))
    )
    words = extract_words(
        docs.select(F.struct(*document_key_columns()).alias("doc_id"), "text"),
        min_length,
    )
    matches = skew_join(
        words.select("doc_id.*", "word"),
        stored(deduped_corrections, "corrections"),
        "word",
    )
    corrections_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("word", "correction")).alias("respelled")
    )

    def correct_batch(texts: list[bytes], pairs_by_doc: list[list | None]) -> zip:
        return zip(
            *(
                _apply_corrections(text, dict(pairs)) if pairs else (None, 0)
                for text, pairs in zip(texts, pairs_by_doc)
            )
        )

    # The correction pairs reuse the output column's name to avoid overwriting any other input column.
    docs_with_corrections = join_on_document_key(
        docs, stored(corrections_by_doc, "needed-corrections")
    )
    corrected_docs = add_computed_columns(
        docs_with_corrections,
        correct_batch,
        "respelled string, n_respelled long",
        text_bytes(),
        F.col("respelled"),
    )
    return corrected_docs.withColumn(
        "respelled", F.coalesce("respelled", F.col("text").cast("string"))
    )


def _apply_corrections(text: bytes, corrections: dict[str, str]) -> tuple[str, int]:
    tokens = re.split(f"({LETTER_PATTERN}+)", text.decode(errors="replace"))
    count = 0
    for i in range(1, len(tokens), 2):
        if (correction := corrections.get(tokens[i].translate(_TO_LOWER))) is not None:
            tokens[i], count = _match_case(tokens[i], correction), count + 1
    return "".join(tokens), count


def _match_case(original: str, correction: str) -> str:
    n_upper = len(correction) if original.isupper() else int(original[0].isupper())
    return correction[:n_upper].translate(_TO_UPPER) + correction[n_upper:]
