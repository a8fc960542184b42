"""Harmonic bin packing of tokenized documents into training sequences.

A piece is in size class j if its length is above 1/(j + 1) and at most 1/j of the sequence
capacity. A sequence of class j holds exactly j pieces, so placement requires no search and no
coordination between tasks: each task packs its own partition, without a shuffle.

Packing whole documents this way could waste up to half of a sequence. A document that would need
too much padding is therefore split first, at the largest slot size that it fills completely.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spokework.llm.texts import slices, select_id_and_text
from spokework.llm.tokenization import Encoder

ID_BYTES = 4
LEFTOVER_CLASS = 0

_ENCODE_BATCH_BYTES = 2 * 2**20
_TOKENS_PER_BATCH = 2**20
_INTEGER_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: object
    ids: bytes
    start: int
    length: int
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return (
            Piece(self.doc_id, head, self.start, length, self.doc_tokens),
            Piece(
                self.doc_id,
                tail,
                self.start + length,
                self.length - length,
                self.doc_tokens,
            ),
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 4096,
    slack: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of `capacity`.

    Returns one row per piece: `doc_id`; the token `ids` as little-endian uint32; their `start` and
    `length` within the document's `doc_tokens`; the `sequence_id` and `offset` in that sequence;
    and the sequence's `size_class`. Every token belongs to exactly one piece. A sequence either
    leaves at most a `slack` fraction of its capacity unused, or has a power-of-two length and
    needs no padding. With `slack` >= 0.5, only documents longer than `capacity` and each task's
    leftover pieces are split.

    Null or empty text is encoded as just `end_id`, and long text spans multiple sequences.
    Duplicate rows and rows with null IDs are packed normally. Empty input returns no rows. Each
    partition is sorted by ID before packing, so task retries produce the same sequences.
    """
    if capacity < 1 or not 0 <= slack < 1:
        raise ValueError("capacity must be positive, and slack at least 0 and below 1")
    sorted_df = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    integer_fields = [StructField(name, LongType()) for name in _INTEGER_COLUMNS]
    schema = StructType(
        [sorted_df.schema["doc_id"], StructField("ids", BinaryType()), *integer_fields]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _TokenizedDocuments(batches, vocabulary, end_id)
        sequences = enumerate(harmonic_pack(documents, capacity, slack))
        while sequence_batch := list(
            islice(sequences, max(1, _TOKENS_PER_BATCH // capacity))
        ):
            output_rows = []
            for sequence_index, (size_class, pieces) in sequence_batch:
                sequence_id = documents.partition << 32 | sequence_index
                offset = 0
                for piece in pieces:
                    output_rows.append((*piece, sequence_id, offset, size_class))
                    offset += piece.length
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `tokens` (count) and `ids`.

    Sequences are padded to `capacity`, except those whose length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    token_count = F.col("tokens")
    padded = F.rpad(
        "ids", capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = F.when(F.bit_count(token_count) == 1, F.col("ids")).otherwise(padded)
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), concatenated.alias("ids"))
        .withColumn("ids", ids)
    )


def harmonic_pack(
    documents: Iterable[Piece], capacity: int, slack: float
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield `(size_class, pieces)` for each sequence, keeping at most one open per size class.

    Sequences still open when the input ends are concatenated and re-split into `LEFTOVER_CLASS`
    sequences: full ones first, then ones with decreasing power-of-two lengths.
    """
    longest_fit = _build_fit_table(capacity, slack)
    open_sequences = defaultdict(list)
    for remainder in documents:
        while remainder.length:
            piece, remainder = remainder.cut(
                longest_fit[min(remainder.length, capacity)]
            )
            size_class = capacity // piece.length
            open_sequences[size_class].append(piece._replace(ids=bytes(piece.ids)))
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)

    leftovers = [piece for pieces in open_sequences.values() for piece in pieces]
    tokens_left = sum(piece.length for piece in leftovers)
    sequence = []
    free_space = 0
    for remainder in leftovers:
        while remainder.length:
            free_space = free_space or (
                capacity
                if tokens_left >= capacity
                else 2 ** (tokens_left.bit_length() - 1)
            )
            piece, remainder = remainder.cut(min(remainder.length, free_space))
            sequence.append(piece)
            tokens_left = tokens_left - piece.length
            free_space = free_space - piece.length
            if not free_space:
                yield LEFTOVER_CLASS, sequence
                sequence = []


def _build_fit_table(capacity: int, slack: float) -> list[int]:
    """Map each length n to the largest piece length <= n that keeps padding within `slack`."""
    longest_fit = [0]
    for length in range(1, capacity + 1):
        longest_fit.append(
            length if capacity % length <= slack * capacity else longest_fit[-1]
        )
    return longest_fit


class _TokenizedDocuments:
    """Iterable that tokenizes a task's rows into one `Piece` each and tracks the partition ID."""

    def __init__(self, batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int):
        self.partition = 0
        self._batches = batches
        self._vocabulary = vocabulary
        self._end = end_id.to_bytes(ID_BYTES, "little")

    def __iter__(self) -> Iterator[Piece]:
        encoder = None
        for batch in self._batches:
            encoder = encoder or Encoder(self._vocabulary)
            self.partition = batch["partition"][0].as_py()
            for start_row, texts in slices(batch["text"], _ENCODE_BATCH_BYTES):
                tokens, offsets = encoder.encode(texts)
                doc_ids = batch["doc_id"].slice(start_row, len(texts))
                offsets = offsets.tolist()
                for doc_id, start, stop in zip(
                    doc_ids.to_pylist(), offsets, offsets[1:]
                ):
                    ids = memoryview(tokens[start:stop].tobytes() + self._end)
                    yield Piece(doc_id, ids, 0, stop - start + 1, stop - start + 1)
