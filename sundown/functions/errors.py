"""Row-level prediction errors and aggregate error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sundown.functions.numeric import safe_divide, square

# A prediction error is large when it exceeds this fraction of the actual duration.
LARGE_ERROR_THRESHOLD = 0.3


def relative_error(prediction: Column, actual: Column) -> Column:
    """Divide the absolute error by the signed actual value, using 1 as the divisor if it is 0."""
    return safe_divide(F.abs(prediction - actual), actual)


def error_columns(prediction: Column, actual: Column) -> dict[str, Column]:
    error = prediction - actual
    return {
        "error": error,
        "abs_error": F.abs(error),
        "pct_error": 100 * relative_error(prediction, actual),
    }


def r_squared(prediction: Column, actual: Column) -> Column:
    """Return the R2 aggregate over rows where both values are non-null; null if their actuals are constant."""
    paired_actual = F.when(prediction.isNotNull(), actual)
    unexplained_fraction = F.try_divide(
        F.avg(square(prediction - actual)), F.var_pop(paired_actual)
    )
    return F.when(F.min(paired_actual) < F.max(paired_actual), 1 - unexplained_fraction)


def regression_metrics(prediction: Column, actual: Column) -> list[Column]:
    """Return the n, mae, mse, rmse and r2 aggregates over rows where both values are non-null."""
    error = prediction - actual
    mse = F.avg(square(error))
    return [
        F.count(error).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r_squared(prediction, actual).alias("r2"),
    ]


def mape(prediction: Column, actual: Column) -> Column:
    """Return the mean absolute percentage error aggregate; null if any scored row has an actual value of 0."""
    zero_count = F.count_if(prediction.isNotNull() & (actual == 0))
    return F.when(
        zero_count == 0, 100 * F.avg(F.abs(F.try_divide(prediction - actual, actual)))
    ).alias("mape")


def bias_metrics(
    prediction: Column, actual: Column, threshold: float = LARGE_ERROR_THRESHOLD
) -> list[Column]:
    """Return aggregates for the mean error and the counts of over-predictions, under-predictions and large errors."""
    error = prediction - actual
    return [
        F.avg(error).alias("bias"),
        F.count_if(error > 0).alias("over_predictions"),
        F.count_if(error < 0).alias("under_predictions"),
        F.count_if(relative_error(prediction, actual) > threshold).alias("high_errors"),
    ]
