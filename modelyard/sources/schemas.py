"""Declared schemas of the tables in a data folder."""

from __future__ import annotations

from typing import NamedTuple


class PassengerField(NamedTuple):
    name: str
    header: str
    data_type: str


# Passenger columns and their CSV header names.
PASSENGER_FIELDS = (
    PassengerField("passenger_id", "PassengerId", "bigint"),
    PassengerField("survived", "Survived", "bigint"),
    PassengerField("pclass", "Pclass", "bigint"),
    PassengerField("full_name", "Name", "string"),
    PassengerField("sex", "Sex", "string"),
    PassengerField("age", "Age", "double"),
    PassengerField("sibsp", "SibSp", "bigint"),
    PassengerField("parch", "Parch", "bigint"),
    PassengerField("ticket", "Ticket", "string"),
    PassengerField("fare", "Fare", "double"),
    PassengerField("cabin", "Cabin", "string"),
    PassengerField("embarked", "Embarked", "string"),
)
PASSENGER_COLUMNS = tuple(field.name for field in PASSENGER_FIELDS)
PASSENGER_HEADERS = tuple(field.header for field in PASSENGER_FIELDS)

TABLE_SCHEMAS = {
    "passengers": ", ".join(
        f"{field.name} {field.data_type}" for field in PASSENGER_FIELDS
    ),
    "passenger_files": "file_name string, exported_at timestamp, csv_text string",
    "passenger_exports": "file_name string, export_name string, csv_text string",
    "districts": "district_id bigint, features array<double>, house_value double",
    "tumours": "sample_id bigint, features array<double>, diagnosis bigint",
    "flowers": "flower_id bigint, features array<double>, species bigint",
    "image_files": "folder string, file_name string, modified_at timestamp, file_bytes binary",
    "photo_files": "folder string, file_name string, modified_at timestamp, file_bytes binary",
    "image_arrays": "image_id bigint, class_name string, height int, width int, pixels binary",
    "epoch_logs": (
        "run_id bigint, epoch int, loss double, accuracy double, val_loss double, "
        "val_accuracy double, logged_at timestamp"
    ),
    "class_scores": (
        "score_id bigint, model_id bigint, book string, true_class bigint, "
        "probabilities array<double>, scored_at timestamp"
    ),
    "value_scores": (
        "score_id bigint, model_id bigint, actual double, predicted double, scored_at timestamp"
    ),
    "codebook": "book string, code bigint, entry_name string, note string",
    "network_weights": "layer_name string, unit_no int, weights array<float>",
}

# A row whose ``csv_text`` is a later split of its file also carries the header and its line offset.
SPLIT_COLUMNS = "header string, lines_before bigint"


def schema_with_splits(table_name: str) -> str:
    """Return the table's schema, with the file split columns appended if it contains CSV text."""
    schema = TABLE_SCHEMAS[table_name]
    return f"{schema}, {SPLIT_COLUMNS}" if "csv_text" in schema else schema
