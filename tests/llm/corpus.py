"""Small test corpora. All languages and texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.queries import SCHEMAS
from feedrecon.sources.tables import create_local_df

SYLLABLES = {
    "aa": ("ka", "mo", "ti", "ru", "sa", "ne", "ho", "ki"),
    "bb": ("stre", "ülm", "wach", "pfe", "ör", "zig", "heim", "bel"),
    "cc": ("жи", "ло", "ва", "тр", "ны", "ск", "ет", "да"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "Slot",
        "shard",
        "copy",
        "rate",
        "fingerprint",
        "lang_pred",
        "offset",
        "id",
        "node",
    ),
    *(
        "source_key",
        "kept_id",
        "row_id",
        "ids",
        "start",
        "length",
        "size",
        "label",
        "held_out",
    ),
    *(
        "_place",
        "_salt",
        "_origin",
        "row",
        "count",
        "content",
        "run",
        "number",
        "shuffle_key",
    ),
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random sentences in one of the synthetic languages."""
    rng = Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


EDGE_CASE_TEXTS = [
    *(None, "", " \t\n", "1234 !?", "a", "x\x00y", "😀 ŉ İstanbul ΟΔΟΣ é 漢字"),
    "it's  we'll\r\n\r\nend <|endoftext|>  <|startoftext|>x  y z\x1c.",
    *(
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(1, 60).upper(),
        generate_text(2, 40_000),
        "z" * 70_000,
    ),
]

# Covers nulls in every column, identical texts with different IDs, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    *(
        (7 * n - 20, text, "aa", "web", len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(500, generate_text(3, 50, "bb"), "bb", "books", 1)] * 2,
    (501, generate_text(4, 50, "bb"), None, None, None),
    (None, generate_text(5, 50), "aa", "web", 1),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, SCHEMAS["documents"]).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of :data:`CONFLICTING_COLUMN_NAMES` not already present."""
    missing_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.withColumns({name: F.lit("extra") for name in missing_columns})


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
