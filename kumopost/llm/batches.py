"""Apply vectorized functions to a text column in size-bounded batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kumopost.llm.arrays import slice_by_weight, run_start_mask
from kumopost.operators.joins import skew_join
from kumopost.session import limit_arrow_batch_size
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# A task's working memory is tens of times this size, or the size of its longest text if that is larger.
BATCH_BYTES = 1 << 20
_ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def utf8(column: str | Column, *, repaired: bool = False) -> Column:
    """Cast a text column to binary, treating null as empty. If `repaired`, replace invalid UTF-8 with U+FFFD."""
    text = F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("")
    )
    return (F.make_valid_utf8(text) if repaired else text).cast("binary")


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` without splitting any text. An oversized text gets its own slice."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, batch_bytes
    )


def _release_memory() -> None:
    """Release memory that a reused worker's allocators retained, so peak usage does not accumulate across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a limited batch size, releasing unused worker memory first."""

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        return function(batches)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def expand_struct(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = f"result_{uuid.uuid4().hex}"
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def left_join_as_struct(
    rows: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `lookup_df` as a single struct column and return the result with that column's generated name.

    `join_keys` maps each key column of `lookup_df` to the expression over `rows` that it must match.
    """
    struct_col, prefix = (f"{kind}_{uuid.uuid4().hex}" for kind in ("match", "key"))
    left = rows.withColumns({prefix + name: value for name, value in join_keys.items()})
    right = lookup_df.select(
        *(F.col(name).alias(prefix + name) for name in join_keys),
        F.struct("*").alias(struct_col),
    )
    return (
        skew_join(left, right, [prefix + name for name in join_keys], "left").drop(
            *(prefix + name for name in join_keys)
        ),
        struct_col,
    )


def with_computed_columns(
    rows: DataFrame,
    texts: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each batch of `texts`. Only `texts` leaves the JVM.

    `texts` may also be a struct whose first field is the text.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for batch in batches:
            for batch_slice in iter_text_slices(
                batch.field(0) if pa.types.is_struct(batch.type) else batch, batch_bytes
            ):
                columns = zip(compute(batch[batch_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    limit_arrow_batch_size(rows.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and run it twice.
    return expand_struct(
        rows,
        F.arrow_udf(evaluate, result_type).asNondeterministic()(texts),
        result_type.names,
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of batches per key value. The partition must be sorted by the integer column `key`."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
            ):
                yield keys[start], batch[start:end]

    return (
        map(itemgetter(1), group) for _, group in groupby(split_by_key(), itemgetter(0))
    )
