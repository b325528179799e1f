"""Byte-level BPE encoding and decoding of documents, with incremental re-encoding after edits."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.prefix_tables import PrefixEncoder, index_tokens
from wakeline.llm.texts import (
    sizes_to_bounds,
    to_list_array,
    iter_slices,
    sanitize_text,
)
from wakeline.sources.files import read_file

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Larger slices have a higher share of repeated words, which are only encoded once.
_SLICE_BYTES = 8 << 20
_DECODE_BATCH_SIZE = 500


@dataclass(frozen=True)
class Tokenizer:
    """A DataFrame tokenizer that applies a ranked vocabulary using prefix tables. There are no special tokens.

    Every method processes whole texts row by row, without a shuffle. Duplicate rows are preserved. A null text or list
    is treated as empty. Other columns are preserved, but one with the same name as an output column is overwritten.
    """

    vocabulary: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken`` rank file, by default the 50k one in the local directory ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
        )
        lines = (line.split() for line in read_file(spark, path).splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            spark.sparkContext.broadcast(
                index_tokens(
                    [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
                )
            )
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, the encoding of ``text``."""
        return docs.withColumn(
            "token_ids", self._over_texts(PrefixEncoder.encodings, "array<int>")
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the token count of ``text``, without transferring the token ids to Spark."""
        lengths = self._over_texts(
            lambda encoder, texts: encoder.encodings(texts).value_lengths(), "int"
        )
        return docs.withColumn("n_tokens", lengths.cast("long"))

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes of ``token_ids``. It is null if any id is null or out of vocabulary."""
        vocabulary = self.vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield _decode_tokens(id_lists, vocabulary.value["tokens"])

        return docs.withColumn(
            "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
        )

    def export(self, docs: DataFrame) -> DataFrame:
        """Add ``token_bytes``, the ids serialized for training token files, and ``decoded`` for verifying them.

        Ids are stored as little-endian unsigned 32-bit integers. Both columns are computed in one pass over the text.
        """

        def encode_for_export(encoder: PrefixEncoder, texts: pa.Array) -> pa.Array:
            id_lists = encoder.encodings(texts)
            rows = np.split(
                id_lists.values.to_numpy().astype("<u4"),
                id_lists.offsets.to_numpy()[1:-1],
            )
            columns = pa.array(
                [row.tobytes() for row in rows], pa.binary()
            ), _decode_tokens(id_lists, encoder.tokens)
            return pa.StructArray.from_arrays(columns, ["token_bytes", "decoded"])

        exported = self._over_texts(
            encode_for_export, "token_bytes binary, decoded binary"
        )
        return docs.withColumns(
            {"token_bytes": exported.token_bytes, "decoded": exported.decoded}
        )

    def tabulate(self, docs: DataFrame) -> DataFrame:
        """Add ``prefix_table``, with one token per byte of ``text``, to support later incremental edits."""
        return docs.withColumn(
            "prefix_table", self._over_texts(PrefixEncoder.tables, "array<int>")
        )

    def edit(self, docs: DataFrame, new_text: Column) -> DataFrame:
        """Set ``text`` to ``new_text`` and incrementally update ``prefix_table`` and ``token_ids``.

        Entries are only recomputed from the first changed byte to the end of the word containing the last one,
        or slightly further if the edit moves the boundary between two pieces.
        """
        vocabulary = self.vocabulary

        def apply_edits(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(**vocabulary.value)
            for old_tables, old_texts, new_texts in batches:
                for rows in iter_slices(old_texts):
                    edits = zip(
                        *(
                            column[rows].to_pylist()
                            for column in (old_tables, old_texts, new_texts)
                        )
                    )
                    tables = [
                        encoder.edited_table(table or [], old, new)
                        for table, old, new in edits
                    ]
                    ids = [
                        [table[end] for end in encoder.token_ends(table, 0, len(table))]
                        for table in tables
                    ]
                    arrays = [
                        pa.array(column, pa.list_(pa.int32()))
                        for column in (tables, ids)
                    ]
                    yield pa.StructArray.from_arrays(
                        arrays, ["prefix_table", "token_ids"]
                    )

        texts = (sanitize_text(text).cast("binary") for text in ("text", new_text))
        edited = F.arrow_udf(
            apply_edits, "prefix_table array<int>, token_ids array<int>"
        )("prefix_table", *texts)
        return docs.withColumns(
            {
                "text": new_text,
                "prefix_table": edited.prefix_table,
                "token_ids": edited.token_ids,
            }
        )

    def _over_texts(
        self, encode_fn: Callable[[PrefixEncoder, pa.Array], pa.Array], result_type: str
    ) -> Column:
        vocabulary = self.vocabulary

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(**vocabulary.value)
            for texts in batches:
                for rows in iter_slices(texts, _SLICE_BYTES):
                    yield encode_fn(encoder, texts[rows])

        return F.arrow_udf(encode_batches, result_type)(sanitize_text("text"))


def _decode_tokens(id_lists: pa.ListArray, tokens: list[bytes]) -> pa.Array:
    token_bytes = pa.array(tokens, pa.binary())
    decoded_batches = []
    for offset in range(0, len(id_lists), _DECODE_BATCH_SIZE):
        batch = id_lists.slice(offset, _DECODE_BATCH_SIZE)
        ids = batch.flatten()
        bounds = sizes_to_bounds(batch.value_lengths().fill_null(0).to_numpy())
        in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        decoded_batches.append(
            pc.binary_join(
                to_list_array(
                    token_bytes.take(pc.if_else(in_vocabulary, ids, None)), bounds
                ),
                b"",
            )
        )
    return pa.concat_arrays(decoded_batches)
