"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt evenly into groups, and each group is packed by one task, longest pieces
first: a piece goes into the open sequence it fills best. When none has room, a new one is opened
with the permitted length that costs least per unit that the remaining pieces can still fill. At
the end every sequence shrinks to the least permitted length that holds its contents. Only ids and
lengths travel, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.session import ship_package
from velotrips.sources.landing import read_table

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
SEQUENCE_OVERHEAD = 128
ATTENTION_SHARE = 1 / 65536  # cost of a pair of positions, where one position costs 1
GROUP_DOCUMENTS = 50_000

PACKED_SCHEMA = (
    "doc_id long, piece long, piece_start long, length long, sequence_id long, sequence_start long, sequence_length long"
)


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: its positions, their pairs and a fixed part for each."""
    return length + ATTENTION_SHARE * length * length + SEQUENCE_OVERHEAD


def pack(
    lengths: Sequence[int], permitted: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces no longer than the greatest permitted length.

    Returns each piece's sequence and its start there, and each sequence's length.
    """
    permitted = sorted(permitted)
    place, start = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    opened: list[int] = []
    room: list[tuple[int, int]] = []  # free space and sequence, sorted
    left = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min(
                (c for c in permitted if c >= size), key=lambda c: (cost(c) / min(c, left), c)
            )
            k = len(used)
            used.append(0)
            opened.append(free)
        place[i], start[i] = k, used[k]
        used[k] += size
        left -= size
        if free > size:
            insort(room, (free - size, k))
    return place, start, [permitted[bisect_left(permitted, u)] for u in used]


def pack_documents(
    docs: DataFrame, length: str, permitted: Sequence[int] = SEQUENCE_LENGTHS, group_documents: int = GROUP_DOCUMENTS
) -> DataFrame:
    """Place every document in training sequences; one row per piece of a document.

    ``length`` names the column with each document's length; null or less than one counts as one
    unit, the document's end mark. A document longer than the greatest permitted length is cut
    into pieces of that length and a rest. Columns: ``doc_id``; ``piece`` (from 0), ``piece_start``
    and ``length`` within the document; ``sequence_id``, ``sequence_start`` and ``sequence_length``.
    Rows that repeat are packed as often as they occur; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    longest = max(permitted)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat([pd.DataFrame({"doc_id": [], "size": []}), *frames]).convert_dtypes()
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        sizes = group["size"].astype("int64")
        pieces = group.loc[group.index.repeat((sizes + longest - 1) // longest)]
        pieces = pieces.assign(piece=pieces.groupby(level=0).cumcount())
        pieces["piece_start"] = pieces["piece"] * longest
        pieces["length"] = (pieces["size"] - pieces["piece_start"]).clip(upper=longest)
        place, start, capacity = pack(pieces["length"].tolist(), permitted)
        first = TaskContext.get().partitionId() << 32
        yield pd.DataFrame(
            {
                **{c: pieces[c].array for c in ("doc_id", "piece", "piece_start", "length")},
                "sequence_id": [first + k for k in place],
                "sequence_start": start,
                "sequence_length": [capacity[k] for k in place],
            }
        )

    size = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(1)), F.lit(1))
    groups = -(-docs.count() // group_documents) or 1
    return docs.select("doc_id", size.alias("size")).repartition(groups).mapInPandas(run, PACKED_SCHEMA)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents for a model that reads bytes: UTF-8 bytes of the text and one end mark."""
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1
    return pack_documents(docs.select("doc_id", size.alias("n")), "n")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the ``documents`` table."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
