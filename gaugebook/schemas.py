"""Schemas and physically valid ranges for the data that the jobs read and write."""

from collections.abc import Mapping

# Valid (min, max) range of each metric, in degrees Fahrenheit, hectopascals, knots and inches.
VALID_RANGES = {
    "mean_temp": (-130.0, 140.0),
    "mean_dewpoint": (-130.0, 140.0),
    "mean_pressure": (850.0, 1100.0),
    "mean_windspeed": (0.0, 200.0),
    "max_temp": (-130.0, 140.0),
    "min_temp": (-130.0, 140.0),
    "precipitation": (0.0, 75.0),
}
METRICS = tuple(VALID_RANGES)
MEASUREMENTS = (*METRICS, "temp_count")

OBSERVATION_COLUMNS = {
    "station_id": "string",
    "obs_date": "date",
    "obs_year": "int",
    "obs_month": "int",
    **dict.fromkeys(METRICS, "double"),
    "temp_count": "int",
}

# Header row of a station CSV file, in the same order as OBSERVATION_COLUMNS.
STANDARD_HEADER = "ID,Date,Year,Month,Mean_Temp,Mean_Dewpoint,Mean_Pressure,Mean_Windspeed,Max_Temp,Min_Temp,Precipitation,Temp_Count"
HEADER_NAMES = dict(zip(OBSERVATION_COLUMNS, STANDARD_HEADER.split(","), strict=True))

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTH_COUNTS = tuple(f"n_{month}" for month in MONTHS)
INVENTORY_HEADER = ",".join(
    ["ID", "Name", "Year", *(month.capitalize() for month in MONTHS)]
)
INVENTORY_COLUMNS = {
    "station_id": "string",
    "station_name": "string",
    "inv_year": "int",
    **dict.fromkeys(MONTH_COUNTS, "int"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TABLE_SCHEMAS = {
    "observations": to_ddl(OBSERVATION_COLUMNS),
    "observation_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "observation_feed": f"message_id bigint, received_at timestamp_ntz, withdrawn boolean, {to_ddl(OBSERVATION_COLUMNS)}",
    "stations": (
        "station_id string, station_name string, country string, latitude double, longitude double, "
        "elevation double, previous_id string"
    ),
    "inventory": to_ddl(INVENTORY_COLUMNS),
    "inventory_files": "file_path string, file_text string",
    "job_requests": (
        "request_id bigint, submitted_at timestamp_ntz, job_name string, inventory_id string, "
        "metric_column string, aux_column string, input_paths array<string>"
    ),
    "text_files": "file_path string, file_text string",
    "documents": "doc_id bigint, text string, lang string",
    "metric_specs": (
        "metric string, header_name string, unit_name string, missing_marker double, min_valid double, max_valid double"
    ),
}

_RESULT_METADATA_DDL = (
    "job string, run int, request_id bigint, saved_at timestamp, grain string, metric string, "
    "year int, month int, inventoryId string"
)

# Collections shared by multiple jobs. Each job populates only its own fields; the rest are read as null.
COLLECTION_SCHEMAS = {
    "averages": f"{_RESULT_METADATA_DDL}, n bigint, avg double",
    "stdev": f"{_RESULT_METADATA_DDL}, stdev double",
    "predicted_averages": f"{_RESULT_METADATA_DDL}, aux_column string, aux_value double, avg double, predicted_avg double",
    "inventory": TABLE_SCHEMAS["inventory"],
}
COLLECTION_BY_STATISTIC = {"avg": "averages", "stdev": "stdev"}
