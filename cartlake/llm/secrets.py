"""Detect leaked credentials using only built-in Spark functions.

A high-recall regex extracts candidates, most of which are checksums, identifiers or long words. A random
forest trained on manually labelled findings filters out these false positives (based on Saha et al.,
"Secrets in Source Code", 2020). The trained forest is compiled to a plain SQL expression.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.corpus import prepare_documents
from cartlake.workspace import materialize, release

_ASSIGNED = r"""(?<=\w=)[^\s"'&;,]{8,}+"""
_KEY = r"(?<![\w+/-])[\w+/-]{16,}+(?:=++(?![\w\"']))?"
# Skip values that contain a URL or an assignment, or are a key wrapped in punctuation; narrower patterns match those.
_SETTING = rf"""(?![(\[{{<`]?{_KEY}[.,;:)\]}}>`]*+(?![^\s"']))(?![^\s"']*?(?:://|{_ASSIGNED}))[^\s"']{{8,}}+"""
CANDIDATE = "|".join(
    [
        r"""(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",  # a quoted value
        _ASSIGNED,  # an unquoted value
        r"""(?<=:)(?=[^\s/])(?<=://[^\s/:]{0,256}:)[^\s"'/]+(?=@)""",  # the password in a URL
        rf"(?<=[=:])(?:[ \t]++|(?<=\s=)){_SETTING}",  # an unquoted config value, including leading whitespace
        _KEY,  # a long base64-like token, including padding
        r"""(?<=\w:)(?!//)[^\s"':=]{8,}+(?![:=])""",  # an unquoted value right after a colon
    ]
)
CONTEXT_CHARACTERS = 40

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = tuple("""
    access account action add admin and api app auth base build cache change class client code config connect
    content context create data default delete dummy element enter error event example factory file filter
    for from get group handle header here host index input insert item key list load local manage message
    model name new not null number object option order pass password path place placeholder port process product
    read replace request response result sample secret server service set source start state store string
    system table test text the this time tion token type update user value view with word write xxx your
    """.split())
# Context keywords and path patterns that make a candidate more or less likely to be a secret.
SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
HARMLESS_WORDS = r"checksum|commit|digest|dummy|etag|example|fake|hash|integrity|md5|public|sample|sha\d|uuid|version"
SECRET_PATHS = r"\.env|conf|credential|deploy|prod|secret|settings"
HARMLESS_PATHS = r"docs?/|example|fixture|\.lock|\.md|mock|sample|test"


@dataclass(frozen=True)
class SecretForest:
    """Decision `trees` as SQL expressions over the features, each voting 0 or 1, and their training dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a `score` column with the fraction of trees that classify each finding as a secret."""
        featurized = findings.withColumn(
            "features", F.struct(*features(self.dictionary))
        )
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda acc, vote: acc + vote
        )
        return featurized.withColumn("score", votes / len(self.trees)).drop("features")


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Scan each full text and return one row per candidate: `doc_id`, `start`, `length`, `score` and `is_secret`.

    `start` is a zero-based character offset. Candidates are reported only by their `sha256`, to avoid
    leaking them. `path` names the column holding the document's source path; a null path is neutral.
    Null and empty texts have no candidates, every occurrence of a repeated candidate is reported, and a
    tied vote counts as a secret. Malformed rows are handled as described in the package docstring.
    """
    return forest.score(find_candidates(docs, path)).select(
        "doc_id",
        "start",
        F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract unlabelled findings: `doc_id`, `path`, `start`, `candidate`, and the context `before` and `after` it."""
    corpus = (
        prepare_documents(docs, path)
        .toDF("doc_id", "text", "path")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    split_docs = corpus.filter(F.col("text").rlike(CANDIDATE)).select(
        "doc_id",
        "path",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("candidates"),
        F.split("text", CANDIDATE).alias("gaps"),
    )
    matches = split_docs.select(
        "doc_id",
        "path",
        "gaps",
        F.posexplode_outer("candidates").alias("number", "match"),
    )
    matches = matches.withColumn("candidate", F.ltrim("match", F.lit(" \t")))
    gap_before = F.get("gaps", "number")
    gap_after = F.get("gaps", F.col("number") + 1)
    left_context = F.concat(
        F.right(gap_before, F.lit(CONTEXT_CHARACTERS)),
        F.regexp_extract("match", r"^[ \t]*", 0),
    )
    with_context = matches.withColumns(
        {
            "advance": F.length(gap_before) + F.length("match"),
            "before": F.substring_index(left_context, "\n", -1),
            "after": F.substring_index(
                F.left(gap_after, F.lit(CONTEXT_CHARACTERS)), "\n", 1
            ),
        }
    )
    start = F.sum("advance").over(
        Window.partitionBy("doc_id").orderBy("number")
    ) - F.length("candidate")
    return with_context.select(
        "doc_id", "path", start.alias("start"), "candidate", "before", "after"
    )


def features(dictionary: Sequence[str] = DICTIONARY) -> list[Column]:
    """Build feature columns from `candidate`, `path`, `before` and `after`. Nulls are treated as empty strings."""
    candidate, path, before, after = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("candidate", "path", "before", "after")
    )
    length = F.greatest(F.length(candidate), F.lit(1))
    char_classes = F.translate(
        candidate, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
    )
    word_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    # Ignore matches inside longer words or hostnames such as example.com, which could suppress a real secret.
    harmless_pattern = rf"(?<![a-z])(?:{HARMLESS_WORDS})(?!\.?[a-z])"

    def transition_rate(pattern: str) -> Column:
        return F.regexp_count(char_classes, F.lit(pattern)) / length

    feature_exprs = {
        "length": length,
        "case_transitions": transition_rate("a(?=A)|A(?=a)"),
        "digit_transitions": transition_rate("[aA](?=0)|0(?=[aA])"),
        "symbol_transitions": transition_rate("[aA0](?=[^aA0])|[^aA0](?=[aA0])"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(candidate), word_pattern, "")) / length,
        "secret_path": F.lower(path).rlike(SECRET_PATHS),
        "harmless_path": F.lower(path).rlike(HARMLESS_PATHS),
        "secret_word": F.lower(before).rlike(SECRET_WORDS),
        "harmless_word": F.lower(F.concat_ws(" ", before, after)).rlike(
            harmless_pattern
        ),
        "assigned": before.rlike(r"[=:]\W*$"),
    }
    return [expr.cast("double").alias(name) for name, expr in feature_exprs.items()]


def train_forest(
    findings: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 8,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most `max_examples` findings with an `is_secret` label, sampled by content hash.

    Findings with a null label are ignored. If the sample has only one class, the forest always predicts it.
    If there are no labels, it classifies every candidate as a secret.
    """
    sample_key = F.xxhash64(
        "candidate", "path", "before", "after", "is_secret", F.lit(seed)
    )
    sample = (
        findings.filter(F.col("is_secret").isNotNull())
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = materialize(
        sample.select(
            F.col("is_secret").cast("int").alias("label"), *features(dictionary)
        )
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        tree_exprs = ["0" if max_label == 0 else "1"]
    else:
        feature_names = examples.columns[1:]
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(vectors)
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
            for tree in model.trees
        ]
    release(examples)
    return SecretForest(tuple(tree_exprs), tuple(dictionary))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in MLlib's `toDebugString` output to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"if(features.{feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"
