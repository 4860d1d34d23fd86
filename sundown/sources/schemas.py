"""Schema definitions for all input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and column types. The name is also the stem of its file or folder."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def columns_of(self, data_type: str) -> list[str]:
        return [
            column
            for column, declared_type in self.types.items()
            if declared_type == data_type
        ]

    def schema(self, columns: Iterable[str] | None = None) -> str:
        return ", ".join(
            f"`{column}` {self.types[column]}" for column in columns or self.types
        )


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


# Circuit attributes shared by the warehouse and the feedback files.
CIRCUIT_ATTRIBUTES = {
    **_columns_of_type(
        "string", "nasp_id nasp_nm dom_intl_flag int_ext_flag lvl_4_prd_nm"
    ),
    **_columns_of_type("date", "cir_inst_date cir_disc_date"),
    **_columns_of_type("string", "vrtcl_mrkt_name sales_tier sr_crctp rptg_crctp"),
    **_columns_of_type(
        "string", "rptg_cir_speed access_speed access_speed_up port_speed pvc_car_speed"
    ),
    **_columns_of_type(
        "double", "access_disc port_disc pvc_car_disc other_disc other_adj"
    ),
    **_columns_of_type(
        "string",
        "rev_type_flag cost_type_flag first_addr_type_code first_city first_state first_zip",
    ),
    **_columns_of_type(
        "string",
        "first_onnet first_inregion first_xolit first_lata onnet_prov company_code vrd_flag",
    ),
    **_columns_of_type(
        "string",
        "opco_rev in_footprint nasp_type cir_tech_type cir_bill_type program vendor biz_case",
    ),
    **_columns_of_type("double", "first_lat first_lgntd second_lat second_lgntd"),
    **_columns_of_type("string", "ien_prov div_port div_access"),
}

ORDER_STATE = {
    **_columns_of_type("string", "mig_status disco_ord_num"),
    **_columns_of_type("date", "disco_date_ordering_strt disco_date_bcom"),
}

CIRCUIT_MASTER = Table(
    "circuit_master",
    {
        "cir_id": "string",
        "prod_yr_mth": "int",
        "rev_loc_div_code": "string",
        **CIRCUIT_ATTRIBUTES,
        **_columns_of_type("double", "total_rev total_cost occ_cost_nonaflt_m6364"),
    },
)

ORDER_SNAPSHOTS = Table(
    "order_snapshots",
    {
        "cir_id": "string",
        "report_date": "date",
        **_columns_of_type("string", "conv_naspid inst_ord_num chg_ord_num"),
        **ORDER_STATE,
    },
)

FEEDBACK_ROWS = Table(
    "feedback_rows",
    {
        "row_id": "bigint",
        "cir_id": "string",
        "prod_yr_mth": "int",
        **CIRCUIT_ATTRIBUTES,
        "margin": "double",
        **ORDER_STATE,
        "disco_duration": "int",
        "prediction": "double",
    },
)

LOGGED_MODELS = ("rf", "gb", "xgb", "lgb", "cat")

PREDICTION_LOG = Table(
    "prediction_log",
    {
        "row_id": "bigint",
        "run_ts": "timestamp_ntz",
        "prod_yr_mth": "int",
        "cir_id": "string",
        "disco_date_ordering_strt": "date",
        **{f"prediction_{model}": "double" for model in LOGGED_MODELS},
        "actual": "int",
    },
)

UPLOAD_FILES = Table(
    "upload_files", {"file_id": "bigint", "file_name": "string", "content": "string"}
)

RESULT_FILES = Table(
    "result_files",
    {
        "file_id": "bigint",
        "experiment_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
)

FEATURE_IMPORTANCES = Table(
    "feature_importances",
    {
        "experiment_id": "bigint",
        **_columns_of_type("string", "stage model feature"),
        "importance": "double",
    },
)

SAVED_MODELS = Table(
    "saved_models",
    {"model": "string", "slot": "int", "feature": "string", "weight": "double"},
)
