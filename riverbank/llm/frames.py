"""Run numpy or Arrow code over a text column, one bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.llm.segments import text_slices


def map_texts(docs: DataFrame, text_col: str, added: str, compute: Callable[..., list[pa.Array]],
              keep_text: bool = False, beside: Sequence[str] = ()) -> DataFrame:
    """``docs`` plus the columns that ``added`` (a schema string) names.

    ``compute`` gets a piece of the text column and returns one array per added
    column; it also gets the columns named in ``beside``. The text itself is
    dropped unless ``keep_text``. Columns are handled by
    position, so repeated names in ``docs`` do no harm."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    given = [text, *[names[docs.columns.index(c)] for c in beside]]
    new = StructType.fromDDL(added)
    source = docs.toDF(*names).withColumn(text, F.col(text).cast("string"))
    keep = [n for n in names if keep_text or n != text]
    fields = [f"n{i}" for i in range(len(new))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*[piece.column(n) for n in keep], *compute(*map(piece.column, given))], [*keep, *fields])

    schema = StructType([source.schema[n] for n in keep])
    for field, kind in zip(fields, new):
        schema = schema.add(field, kind.dataType)
    shown = [c for n, c in zip(names, docs.columns) if n in keep]
    return source.mapInArrow(run, schema).toDF(*shown, *new.names)


def replace_text(docs: DataFrame, text_col: str, change: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with its text column changed and all else as it was."""
    out = map_texts(docs, text_col, "changed string", lambda texts: [change(texts)])
    names = [f"c{i}" for i in range(len(out.columns))]
    others = iter(names[:-1])
    order = [names[-1] if c == text_col else next(others) for c in docs.columns]
    return out.toDF(*names).select(*order).toDF(*docs.columns)


def keep_rows(docs: DataFrame, text_col: str, judge: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` marks true."""
    out = map_texts(docs, text_col, "verdict boolean", lambda texts: [judge(texts)], keep_text=True)
    names = [f"c{i}" for i in range(len(out.columns))]
    return out.toDF(*names).where(names[-1]).select(*names[:-1]).toDF(*docs.columns)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from (a null id does not)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
