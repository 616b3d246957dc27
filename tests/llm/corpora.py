"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sha",
    "té",
    "vü",
    "ño",
    "bri",
    "do",
    "fe",
    "gan",
    "hu",
    "語",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    spans count score size fingerprint component_id bucket chosen start end n_words contaminated epoch copies
    target weight line words lines drop root col pos term tokens
""".split()


def make_random_text(rng: Random, num_words: int) -> str:
    """Generate `num_words` random words, with repeated trigrams being unlikely."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def corpus(
    spark: SparkSession, texts: dict | list, num_partitions: int = 3
) -> DataFrame:
    """Build documents from {id: text} or (id, text) pairs, with extra columns to expose name collisions."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(doc_id, text, "en", "web") for doc_id, text in pairs]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add pass-through columns, including a non-orderable map and one with a dot in its name."""
    return df.withColumns(
        {
            **dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("x")),
            "tags": F.create_map(F.lit(1), F.lit(2)),
        }
    )


def make_overlapping_texts(seed: int, num_docs: int = 60) -> list[tuple]:
    """Generate (id, text) pairs that share passages of varying length, followed by edge-case rows."""
    rng = Random(seed)
    passages = [
        make_random_text(rng, num_words) for num_words in (3, 6, 9, 20, 34, 35, 36, 80)
    ]
    pairs = []
    for doc_id in rng.sample(range(-20, 900), num_docs):
        parts = [
            rng.choice([*passages, *[make_random_text(rng, rng.randint(1, 30))] * 8])
            for _ in range(5)
        ]
        pairs.append((doc_id, rng.choice([" ", "\n", " \t"]).join(parts)))
    repeated_passage = make_random_text(rng, 40)
    return [
        *pairs,
        pairs[0],
        (pairs[1][0], "another text under a used id"),
        (None, pairs[2][1]),
        (1001, None),
        (1002, ""),
        (1003, " \t\x0b\x0c\r\n"),
        (1004, pairs[3][1]),
        (2**62, pairs[3][1]),
        (-(2**62), pairs[4][1].upper()),
        (1005, f"{repeated_passage} and {repeated_passage}"),
        (1006, "a " * 300),
        (1007, "\0" * 70 + "no break here\x1f!"),
        (1008, "b" + "\0" * 120),
    ]


def normalize_documents(pairs: list[tuple]) -> dict[int, str]:
    """Normalize (id, text) pairs as the operators do: drop null IDs, treat null text as empty, deduplicate by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in pairs if doc_id is not None)
    )


def contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_ids = {}
    for node in sorted(nodes):
        frontier = [] if node in component_ids else [node]
        component_ids.setdefault(node, node)
        while frontier:
            current = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and has_edge(current, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, node))
            frontier += neighbours
    return component_ids
