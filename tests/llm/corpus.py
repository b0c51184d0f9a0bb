"""Helpers for building small test corpora. All text and both languages are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi nu pa re si to ve wa ki la mo ne pu ra".split(),
    "bb": "schü ber tzig ung öch keit pfa zwei gör ßen eich ärm dru flö hef jäg".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "12345 67.8 ###",
    "no break em space \x1c \x85 end",
    "é İstanbul ΟΔΟΣ ǅ ﬁ Å 한국어 中文 \U0001f600\U0001f3fd",
    "nul\0inside it's we'LL '' ''s",
    "line\nline\n\n \nline\r\nline",
]


def generate_text(random: Random, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""

    def generate_word(starts_sentence: bool) -> str:
        word = "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        return word.capitalize() if starts_sentence else word

    separators = random.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        generate_word("." in prev_sep) + sep
        for prev_sep, sep in zip([".", *separators], separators, strict=False)
    ).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = None
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0 and a null source."""
    return create_df(
        spark,
        [
            (doc_id, text, lang, None, text and len(text) or 0)
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one with a dotted name and one whose name operators use internally."""
    return df.withColumns(
        dict.fromkeys([*column_names, "odd.name", "Fields"], lit("clash"))
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )
