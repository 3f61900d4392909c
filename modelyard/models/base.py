"""Base class for fitted tabular models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame

from modelyard.filesystem import Folder

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Model(ABC):
    """Fitted parameters that score batch or streaming DataFrames using column expressions."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the model's output columns added."""

    def save(self, path: str) -> None:
        Folder(path).write_json(MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(**Folder(path).read_json(MODEL_FILE))
