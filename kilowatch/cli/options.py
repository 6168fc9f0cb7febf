"""Shared CLI options, defined as types annotated with help text."""

from datetime import datetime
from typing import Annotated, Literal

ReadingsPath = Annotated[str, "Parquet table of typed readings"]
MessagesPath = Annotated[str, "Parquet table of the message log"]
ModelsPath = Annotated[str, "Parquet table of saved model versions"]
ModelKind = Annotated[
    Literal["plain", "bundle", "any"], "use the newest usable model of this kind"
]
TablePath = Annotated[str, "Parquet table of any schema"]
CleaningStatsPath = Annotated[
    str, "Parquet table of cleaning figures, one row per column"
]
CleanedPath = Annotated[str, "Parquet table of cleaned records"]
RawCsvPath = Annotated[str, "raw CSV input, see --layout"]
CsvLayout = Annotated[
    Literal["files", "inferred", "exports"],
    "CSV files with the standard header, CSV files with any headers, or a Parquet table of files",
]
PredictionsPath = Annotated[str, "prediction files, see --layout"]
PredictionLayout = Annotated[
    Literal["folders", "listing"], "folders of JSON files, or a Parquet table of files"
]
OutputPath = Annotated[str, "folder that the job writes"]
PartitionPeriod = Annotated[
    Literal["hour", "day", "month"], "calendar period of one table partition"
]
AlertThreshold = Annotated[float, "load in kW above which an alert is raised"]
RowLimit = Annotated[int, "rows kept per meter"]
RefreshTime = Annotated[
    datetime | None, "UTC time to stamp on the alerts; by default the clock's"
]
RidgePenalty = Annotated[float, "ridge penalty"]

Source = Annotated[
    str, "kafka://host:port/topic, a folder of Parquet messages, or jsonl:FOLDER"
]
StartingOffsets = Annotated[
    Literal["earliest", "latest"], "where to begin if there is no checkpoint yet"
]
AsOf = Annotated[
    datetime | None, "join a Parquet topic at the offsets it had at this UTC time"
]
BatchSize = Annotated[
    int | None, "most messages (Kafka) or files (folders) in one batch"
]
CheckpointPath = Annotated[str, "folder for the stream's progress; reuse it to resume"]
TriggerInterval = Annotated[
    float, "seconds between batches; 0 starts each as soon as the last has ended"
]
Drain = Annotated[
    bool, "work through what is there and end, instead of running until stopped"
]
