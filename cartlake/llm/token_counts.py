"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Only new and updated texts are tokenized. An insert adds a document's counts, a delete subtracts them,
and an update does both. Totals are sums, so deltas can be applied in any order and batched in any way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import PurePosixPath

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.corpus import prepare_documents
from cartlake.sources.location import Location

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern for byte-level BPE. Merges apply only within a match.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+\z|\s+(?!\S)|\s+"
)
# The lookahead in SPLIT_PATTERN overflows on a million consecutive whitespace characters. A pre-token
# ends just before the last character of a whitespace run, so it is safe to split the text there.
_LONG_WHITESPACE_END = re.compile(
    r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])(?<=[^\S\x1c-\x1f]{1000})"
)
_SAFE_LENGTH = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: BPE ranks (`.tiktoken`), `tokenizers` (`.json`) or SentencePiece (`.model`)."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read the file from any storage Spark supports. The content is broadcast, so executors need no access to it."""
        file = Location(spark, path)
        name = PurePosixPath(path).name
        if (
            not name.endswith((".tiktoken", ".json", ".model"))
            or file.size() > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(f"{path} is not the file of a tokenizer")
        return cls(name, file.read_bytes())

    @property
    def version(self) -> str:
        """File name plus a content hash, so editing the file changes the version."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:8]}"


def build_token_counter(name: str, content: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text without truncation.

    No special tokens are added, and any that appear in the input are tokenized as plain text.
    """
    if name.endswith(".tiktoken"):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: sum(
            len(encoding.encode_ordinary(chunk))
            for chunk in _split_long_whitespace(text)
        )
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _split_long_whitespace(text: str) -> list[str]:
    return [text] if len(text) < _SAFE_LENGTH else _LONG_WHITESPACE_END.split(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, the `tokenizer` version, `n_tokens` and `n_bytes` for each document.

    Null and empty texts count as documents with zero tokens. See the package docstring for how irregular
    rows are handled.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.name, vocabulary.content)
    )

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or build_token_counter(*broadcast_vocabulary.value)
            token_counts = pa.array(
                (counter(text.as_py()) for text in batch["text"]), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", token_counts)

    prepared_docs = prepare_documents(docs, "source", "lang").select(
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").alias("text"),
    )
    counts = prepared_docs.mapInArrow(
        add_token_counts,
        "doc_id long, source string, lang string, n_bytes long, n_tokens long",
    )
    return counts.withColumn("tokenizer", F.lit(vocabulary.version)).select(
        "doc_id", *GROUP_COLUMNS, "n_tokens", "n_bytes"
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace the `before` counts with `after`. The source, language or tokenizer version may change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = [
        (sign * F.coalesce(name, F.lit(0))).cast("long").alias(name)
        for name in ("n_tokens", "n_bytes")
    ]
    return counts.select(
        *GROUP_COLUMNS, F.lit(sign).cast("long").alias("n_documents"), *signed_measures
    )


class TokenRollup:
    """Persisted totals updated by a single writer in named batches, each applied atomically and exactly once.

    A commit writes the new totals to a staging folder, then renames it to include the batch name. This
    single rename both publishes the totals and records the batch. Earlier snapshots remain as an audit trail.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [folder.partition("-")[2] for folder in self._folders()]

    def totals(self) -> DataFrame:
        """Return the current totals. A null source or language is a valid group key, and all-zero groups are omitted."""
        return self._latest(self._folders())

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply the deltas and return True, or False if the batch was already committed. Suitable for `foreachBatch`."""
        if not re.fullmatch(r"[\w.-]+", str(batch_id)):
            raise ValueError(
                f"A batch's name may hold only letters, digits, '_', '.' and '-', unlike {batch_id!r}"
            )
        folders = self._folders()
        if any(folder.partition("-")[2] == str(batch_id) for folder in folders):
            return False
        combined = self._latest(folders).unionByName(
            deltas.select(*GROUP_COLUMNS, *MEASURES)
        )
        totals = combined.groupBy(*GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        staging = self._root / f"_adding-{uuid.uuid4().hex}"
        totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES)).write.parquet(
            staging.path
        )
        staging.move_to(self._root / f"{len(folders):010}-{batch_id}")
        return True

    def _folders(self) -> list[str]:
        return [name for name in self._root.names() if re.match(r"\d{10}-", name)]

    def _latest(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.read.schema(TOTALS_SCHEMA).parquet()
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            (self._root / folders[-1]).path
        )
