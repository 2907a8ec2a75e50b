"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import collect_rows

_SYLLABLES = "ka lo mi ren tu sha ved or ün é ño bel 文 ist pa qui".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "no\xa0break\u2003here\x1cor\x85there",
    "nul \x00 and nul\x00 differ from nul",
    "😀 " * 90,
    "a" * 700,
    "ab " * 300,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, n_words: int) -> str:
    separators = rng.choices([" ", ". ", "\n", "  "], [20, 2, 1, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, n_words), separators)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` edits to ``text``, each replacing a word with zero to two random words."""
    parts = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(parts))
        parts[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(parts)


def make_corpus_with_duplicates(seed: int = 0) -> list[tuple[int, str | None]]:
    """Mix unique texts, edge cases, exact and near duplicates, and a passage shared by a third of the rows."""
    rng = random.Random(seed)
    unique_texts = [random_prose(rng, rng.randint(5, 250)) for _ in range(60)]
    passage = random_prose(rng, 60)
    cluster_text = random_prose(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *unique_texts,
        *rng.sample(unique_texts, 8),
        *(
            apply_random_edits(rng, text, rng.randint(1, 6))
            for text in rng.choices(unique_texts, k=30)
        ),
        *(
            f"{random_prose(rng, rng.randint(0, 40))} {passage} {random_prose(rng, 20)}"
            for _ in range(90)
        ),
        *[cluster_text] * 40,
        *(apply_random_edits(rng, cluster_text, rng.randint(1, 3)) for _ in range(40)),
        " und ".join([random_prose(rng, 50)] * 3),
        "ab " * 200,
    ]
    ids = rng.sample(range(-50, 5000), len(texts) - 2) + [-(1 << 63), 1 << 62]
    return list(zip(ids, texts))


def make_corpus_with_edge_case_ids(
    seed: int = 1,
) -> list[tuple[int | None, str | None]]:
    """Build a corpus with null ids, an id shared by different texts, and duplicate rows."""
    rng = random.Random(seed)
    a, b, c, d, e = (random_prose(rng, 150) for _ in range(5))
    near_duplicate = apply_random_edits(rng, a, 1)
    return [
        (5, a),
        (5, b),
        (7, c),
        (7, c),
        (9, b),
        (None, near_duplicate),
        (None, d),
        (None, None),
        (5, e),
    ]


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted so the result does not depend on Spark's row order."""
    return sort_rows(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
