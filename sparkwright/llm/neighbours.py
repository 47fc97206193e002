"""Work on each row together with the row that follows it in id order.

No window over all rows is needed. Quantiles of the ids cut them into ranges,
each range is sorted by itself, and the first row of a range is sent to the
range before it as well, where it only serves as the last row's follower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_LEAST = -(1 << 63)


def map_with_next(docs: DataFrame, of_text: Callable[[str], object],
                  row: Callable[[str, object, str, object], tuple], schema: str,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and the columns of ``schema`` for every document.

    ``of_text`` is computed once for each text; ``row(text, own, next_text,
    next_own)`` gives the columns. The last document is followed by the first,
    a single one by itself. Rows with the same id follow each other in the
    order of their texts; null ids come first and null texts are empty.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.coalesce(F.col(doc_id).cast("long"), F.lit(_LEAST)).alias("place"))
    least = keyed.agg(F.min("place")).first()[0]
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cuts = (keyed.select(F.percentile_approx(
        "place", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]) or []
    cuts = np.array(sorted({c for c in cuts if c != least}), np.int64)

    @F.pandas_udf("array<long>")
    def ranges_of(places: pd.Series) -> pd.Series:
        """The row's own range, then those in which it only follows."""
        at = np.searchsorted(cuts, places.to_numpy(), "right")
        out = []
        for place, k in zip(places.to_numpy(), at.tolist()):
            leads = k and cuts[k - 1] == place
            out.append([k, *[k - 1] * bool(leads), *[len(cuts)] * bool(place == least)])
        return pd.Series(out)

    dealt = (keyed.select("doc_id", "text", "place", F.posexplode(ranges_of("place"))
                          .alias("follower", "range"))
             .repartition("range").sortWithinPartitions("range", F.col("follower") > 0, "place",
                                                        "text")
             .select("range", (F.col("follower") > 0).alias("follows"), "doc_id", "text"))

    returned = T.StructType.fromDDL(f"doc_id long, {schema}")
    kinds = to_arrow_schema(returned)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for item in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if held and held[0] == item[0] and held[1]:
                    continue  # only the first of several followers counts
                now = (*item, of_text(item[3]))
                if held and held[0] == item[0]:
                    done.append((held[2], *row(held[3], held[4], now[3], now[4])))
                held = now
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*done), kinds)], schema=kinds)

    return dealt.mapInArrow(run, returned)
