"""Input column specification (``SeriesSpec``) and forecast settings (``ForecastConfig``)."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import AtomicType, NumericType, StructType

# Supported sampling frequencies, in order of precedence.
CADENCE_KINDS = (
    "month_start",
    "month_end",
    "business_month_start",
    "business_month_end",
    "fixed",
    "business_day",
    "business_hour",
    "week_of_month",
)

# A series' scaler is fitted on all rows, fitted on training rows, or loaded from its saved model.
SCALER_SOURCES = ("all", "train", "stored")

# Column names that the operators add. Key columns must not collide with them.
_RESERVED_COLUMNS = frozenset(
    "actual age block channel channels course digest epoch error expected feature fingerprint gap "
    "held hi highest horizon kind lane latest layer leg level levels lo load lowest moments n "
    "outcome outcomes own part period piece pos predicted prediction previous scenario scope seed "
    "shard slots span split start state status step task times total ts values wanted weights "
    "x y".split()
)


@dataclass(frozen=True)
class SeriesSpec:
    """The key, time, feature and target columns of a time series table.

    Each series is sorted by ``time``. Ties are broken by the optional ``tiebreak`` column (nulls
    first), then by the channel values.
    """

    keys: tuple[str, ...]
    time: str
    features: tuple[str, ...]
    target: str
    tiebreak: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "features", tuple(self.features))
        if not self.keys:
            raise ValueError("a series needs at least one key column")
        for key in self.keys:
            name_match = re.fullmatch(r"(?![vV]\d+$)[A-Za-z]\w*", key, re.ASCII)
            if not name_match or key.lower() in _RESERVED_COLUMNS:
                raise ValueError(
                    f"rename key column {key!r}: it is reserved or not an identifier"
                )

    @property
    def channels(self) -> tuple[str, ...]:
        """The features in order, followed by the target. Duplicates count as separate channels."""
        return (*self.features, self.target)

    def check(self, schema: StructType) -> None:
        """Validate ``schema``, failing fast on missing columns or unsupported types."""
        required = (self.time, *self.keys, *self.channels, self.tiebreak)
        missing = [column for column in required if column not in (None, *schema.names)]
        if missing:
            raise ValueError(
                f"the input lacks the columns {missing}; it has {schema.names}"
            )
        non_numeric = [
            c for c in self.channels if not isinstance(schema[c].dataType, NumericType)
        ]
        if non_numeric:
            raise TypeError(f"channels must be numeric, but {non_numeric} are not")
        time_type = schema[self.time].dataType.simpleString()
        if time_type not in ("string", "date", "timestamp", "timestamp_ntz"):
            raise TypeError(
                f"{self.time!r} must hold text, dates or timestamps, not {time_type}"
            )
        if self.tiebreak and not isinstance(schema[self.tiebreak].dataType, AtomicType):
            raise TypeError(
                f"{self.tiebreak!r} must hold single values to order equal times by"
            )


@dataclass(frozen=True)
class Cadence:
    """A sampling frequency: ``n`` microseconds for ``fixed``, otherwise ``n`` units of ``kind``."""

    kind: str
    n: int = 1

    def __post_init__(self) -> None:
        if self.kind not in CADENCE_KINDS or self.n < 1:
            raise ValueError(f"a cadence is a positive count of one of {CADENCE_KINDS}")

    @classmethod
    def every(cls, interval: timedelta) -> Cadence:
        return cls("fixed", interval // timedelta(microseconds=1))


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for preprocessing, training and forecasting.

    Attributes:
        window: Number of input rows used to predict the next row.
        horizon: Number of steps to forecast.
        holdout_ratio: Most recent fraction of each series, held out for evaluation.
        scaler: One of ``SCALER_SOURCES``.
        cadence: Frequency of the forecast timestamps. Inferred per series if unset.
        tail_windows: Number of windows of recent rows used to infer a series' cadence.
        decay: Factor applied to the learning rate every ``decay_epochs`` epochs.
        max_resident_bytes: Maximum bytes of a series' training data that a task keeps in memory.
            Larger series are streamed, which produces the same model.
        checkpoint_updates: Approximate number of updates per series between checkpoints. An
            in-memory series completes at least one epoch.
        unsharded_samples: Maximum number of samples for fine-tuning a series in a single task.
        shard_samples: Samples per shard, and rows per stored block of training data.
        sync_epochs: Number of epochs between averaging the fleet-wide model across shards.
    """

    window: int = 10
    horizon: int = 50
    holdout_ratio: float = 0.2
    scaler: str = "all"
    cadence: Cadence | None = None
    tail_windows: int = 10
    hidden_size: int = 32
    n_layers: int = 3
    epochs: int = 200
    batch_size: int = 128
    learning_rate: float = 1e-3
    decay: float = 0.9
    decay_epochs: int = 20
    seed: int = 1230
    max_resident_bytes: int = 128 * 2**20
    checkpoint_updates: int = 4_096
    unsharded_samples: int = 16_384
    shard_samples: int = 2_048
    sync_epochs: int = 20

    def __post_init__(self) -> None:
        for name in (
            "window",
            "horizon",
            "tail_windows",
            "hidden_size",
            "n_layers",
            "epochs",
            "batch_size",
            "learning_rate",
            "decay",
            "decay_epochs",
            "max_resident_bytes",
            "checkpoint_updates",
            "unsharded_samples",
            "shard_samples",
            "sync_epochs",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if not 0 < self.holdout_ratio < 1:
            raise ValueError("holdout_ratio must lie strictly between 0 and 1")
        if self.scaler not in SCALER_SOURCES:
            raise ValueError(f"scaler must be one of {SCALER_SOURCES}")

    @property
    def tail_rows(self) -> int:
        return self.tail_windows * self.window

    @property
    def recipe(self) -> tuple:
        """The hyperparameters that determine the trained model for a given set of samples."""
        lr_args = (self.learning_rate, self.decay, self.decay_epochs)
        return (
            self.hidden_size,
            self.n_layers,
            self.epochs,
            self.batch_size,
            *lr_args,
            self.seed,
        )

    def rate_in(self, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch."""
        return self.learning_rate * self.decay ** (epoch // self.decay_epochs)
