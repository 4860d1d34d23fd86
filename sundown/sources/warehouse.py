"""Read from SQL databases over JDBC and run Spark SQL scripts."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sundown.domain import MONTH, Months
from sundown.functions.constants import quoted
from sundown.operators.columns import require_columns
from sundown.sources.schemas import Table

JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC data source. ``options`` are Spark's JDBC options, such as credentials."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = JDBC_BATCH_SIZE

    @property
    def properties(self) -> dict[str, str]:
        return {"fetchsize": str(self.batch_rows), **self.options}

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Read the result of a query in the database's SQL dialect over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.properties)
            .load()
        )

    def table(
        self,
        spark: SparkSession,
        name: str,
        table_schema: Table,
        predicates: Iterable[str] = (),
    ) -> DataFrame:
        """Read a table or view with the declared schema, using one connection per partition predicate.

        ``predicates`` are non-overlapping conditions in the database's dialect; see ``monthly_partition_predicates``.
        """
        df = spark.read.jdbc(
            self.url,
            name,
            predicates=list(predicates) or None,
            properties=self.properties,
        )
        return conform_to_schema(df, table_schema)


def monthly_partition_predicates(months: Months) -> list[str]:
    return [f"{MONTH} = {month}" for month in months.each()]


def conform_to_schema(df: DataFrame, table_schema: Table) -> DataFrame:
    """Convert database rows, which have uppercase column names and decimal types, to the declared schema."""
    df = df.toDF(*(name.lower() for name in df.columns))
    require_columns(df, table_schema.columns, table_schema.name)
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {name}"
            for name, dtype in table_schema.types.items()
        )
    )


def run_script(
    spark: SparkSession, statements: Iterable[str], params: Mapping[str, object]
) -> DataFrame | None:
    """Run Spark SQL statements in order and return the last result. The first failure raises and aborts the script.

    ``:name`` binds a value and ``IDENTIFIER(:name)`` binds a table name; both are safe from SQL injection.
    """
    result_df = None
    for statement in statements:
        if result_df is not None:
            # Queries are lazy, so force execution to surface any failure before the next statement takes effect.
            result_df.write.format("noop").mode("append").save()
        result_df = spark.sql(
            statement,
            args={
                name: value for name, value in params.items() if f":{name}" in statement
            },
        )
    return result_df
