"""Definitions and CSV schemas for the three measurement feeds."""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: CSV columns in default order, plus the device ID and time column names."""

    name: str
    columns: dict[str, str]
    device: str
    time: str

    @property
    def prefix(self) -> str:
        """The key prefix where the feed's raw files land."""
        return f"raw/{self.name}/"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def measurements(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "double"
        ]

    @property
    def counts_nanos(self) -> bool:
        """Whether the time column holds epoch nanoseconds rather than datetime strings."""
        return self.time == "time_nano"


WEATHER = Feed(
    name="weather",
    columns={
        "station_id": "bigint",
        "city": "string",
        "time_date": "string",
        "temperature": "double",
        "humidity": "double",
        "pressure": "double",
        "wind_speed": "double",
        "rain_mm": "double",
        "remark": "string",
    },
    device="station_id",
    time="time_date",
)

POLLUTION = Feed(
    name="pollution",
    columns={
        "station_id": "bigint",
        "city": "string",
        "time_date": "string",
        "pm25": "double",
        "pm10": "double",
        "no2": "double",
        "o3": "double",
    },
    device="station_id",
    time="time_date",
)

SENSOR = Feed(
    name="sensor",
    columns={
        "sensor_id": "bigint",
        "city": "string",
        "time_nano": "string",
        "pm25": "double",
        "temperature": "double",
        "humidity": "double",
    },
    device="sensor_id",
    time="time_nano",
)

FEEDS = {feed.name: feed for feed in (WEATHER, POLLUTION, SENSOR)}
FEED_PREFIXES = tuple(feed.prefix for feed in FEEDS.values())
LANDING_BUCKET = "landing"
