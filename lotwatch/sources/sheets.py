"""CSV sheet layouts, a reader for manually edited task sheets, and a writer for full-table exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lotwatch.sources.journal import committing_writer, allocate_next_batch
from lotwatch.sources.schemas import SCHEMAS

# Escape quotes by doubling them, preserve whitespace, and write both null and '' as a blank cell.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Spark's CSV reader maps blank cells to this sentinel and the sentinel to null, keeping null distinct from ''.
SENTINEL_CHARACTER = "\N{OBJECT REPLACEMENT CHARACTER}"

# Maps column names to the headers shown in reports.
DISPLAY_NAMES = {
    "mark_model": "Марка, модель",
    "complectation": "Комплектация",
    "modification": "Модификация",
    "year": "Год",
    "dealer": "Имя дилера",
    "price_with_discount": "Цена со скидками",
    "price_no_discount": "Цена без скидок",
    "price_with_discount_difference": "Разница цены со скидками",
    "price_no_discount_difference": "Разница цены без скидок",
    "position_price": "Позиция по цене",
    "position_actual": "Позиция по актуальности",
    "position_total": "Позиция общая",
    "link": "Ссылка",
    "stock": "В наличии",
    "for_order": "Под заказ",
    "with_nds": "Цена с НДС",
    "condition": "Состояние/пробег",
    "in_stock": "Наличие",
    "services": "Услуги",
    "tags": "Стикеры",
    "photos": "Количество фото",
    "region": "Регион",
    "min_price_with_discount": "Мин. цена со скидками",
    "min_price_no_discount": "Мин. цена без скидок",
    "max_price": "Макс. цена",
    "min_price_with_discount_difference": "Разница мин. цена со скидками",
    "min_price_no_discount_difference": "Разница мин. цена без скидок",
    "max_price_difference": "Разница макс. цена",
    "mark": "Марка",
    "mark_count": "Количество по марке",
    "goods_type": "GoodsType",
    "type_of_vehicle": "TypeOfVehicle",
    "body_type": "BodyType",
    "url": "Ссылка",
    "total_count": "Количество всего",
}


class SheetError(ValueError):
    """Raised when a sheet is missing columns that its job requires."""


@dataclass(frozen=True)
class SheetLayout:
    """The layout of one sheet type.

    Headers are ``labels`` if given, otherwise the display names, or the raw column names when ``display`` is False.
    ``title`` is the user-facing sheet name, if it differs from ``name``.
    """

    name: str
    columns: tuple[str, ...]
    separator: str = ","
    display: bool = True
    title: str = ""
    labels: tuple[str, ...] = ()

    @property
    def headers(self) -> list[str]:
        """The values of the header row."""
        return list(self.labels) or [
            DISPLAY_NAMES[column] if self.display else column for column in self.columns
        ]

    @property
    def options(self) -> Mapping[str, str]:
        """The options for Spark's CSV reader and writer."""
        return {**CSV_OPTIONS, "sep": self.separator}


def sheet_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for CSV files with a header row and multiline cells."""
    return spark.read.options(**CSV_OPTIONS, header=True, multiLine=True)


def read_task_sheet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a task sheet with the declared schema of its table.

    Users may reorder columns or add extra ones. A missing column raises ``SheetError``.
    Blank cells are read as null, and a pair of quotes as an empty string.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    header = sheet_reader(spark).csv(path).columns
    if missing_columns := [
        name for name in expected_schema.names if name not in header
    ]:
        raise SheetError(
            f"The sheet {path} lacks the columns: {', '.join(missing_columns)}."
        )
    fields = [
        (
            expected_schema[name]
            if name in expected_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    reader = sheet_reader(spark).schema(StructType(fields))
    return reader.csv(path, enforceSchema=False, nullValue=SENTINEL_CHARACTER).select(
        *expected_schema.names
    )


def write_table_sheet(
    df: DataFrame, folder: str, layout: SheetLayout, order_by: Sequence[str]
) -> None:
    """Write a new version of a sorted sheet as numbered part files. An empty sheet still gets a header row."""
    batch = allocate_next_batch(
        df.sparkSession, f"{folder}/{layout.name}", replaces=True
    )
    output_df = df.orderBy(*order_by).select(*layout.columns).toDF(*layout.headers)
    committing_writer(output_df).options(**layout.options).csv(batch.path, header=True)
