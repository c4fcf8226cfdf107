"""Helpers for testing the training-data operators on synthetic documents and vectors."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SYLLABLES_BY_LANGUAGE = {
    "en": "the th ing and ed wh ly sh".split(),
    "de": "sch ein ung ü ß keit ch zu".split(),
    "ru": "ст ова ни жи ый ра щ по".split(),
}
# Names of output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = """
    alpha block bucket candidate cell confidence copies count decoded detections document end epoch
    fingerprint first fit host id key kind label lang_pred leader leaf licenses lot n_words node
    origin page path position rank repeat repeats rule score secrets shard side site size start
    target token_ids vector verdict weight x y odd.name""".split()


def generate_text(seed: int, n_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic synthetic text from the syllables for ``lang``."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES_BY_LANGUAGE[lang], k=rng.randint(1, 4))
        for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_ordered(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return df.select(order_by, column).toArrow().sort_by(order_by)[column].to_pylist()


def write_table(df: DataFrame, data_dir, table_name: str) -> str:
    """Write ``df`` as a Parquet table under ``data_dir`` and return that directory's path."""
    df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    return any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def min_label_by_component(
    labels: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """For each node index, return the minimum non-null label in its connected component."""
    components = [{node} for node in range(len(labels))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({labels[node] for node in component} - {None}, default=None)
        for component in components
    ]
