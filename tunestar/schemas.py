"""Table specifications of the warehouse.

One specification per table drives the column order, the casts, and the
constraint checks (required columns and text limits). Limits count
characters, not bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limited(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Column("artist", "string"),
        Column("auth", "string", max_length=10),
        Column("first_name", "string"),
        Column("gender", "string", max_length=10),
        Column("itemInSession", "smallint"),
        Column("last_name", "string"),
        Column("length", "decimal(18,0)"),
        Column("level", "string", max_length=6),
        Column("location", "string"),
        Column("method", "string", max_length=6),
        Column("page", "string", max_length=20),
        Column("registration", "bigint"),
        Column("session_id", "bigint"),
        Column("song", "string"),
        Column("status", "smallint"),
        Column("ts", "bigint"),
        Column("user_agent", "string"),
        Column("user_id", "bigint"),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Column("num_songs", "smallint"),
        Column("artist_id", "string", max_length=20),
        Column("artist_latitude", "double"),
        Column("artist_longitude", "double"),
        Column("artist_location", "string"),
        Column("artist_name", "string"),
        Column("song_id", "string", max_length=25),
        Column("title", "string"),
        Column("duration", "decimal(18,0)"),
        Column("year", "smallint"),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Column("sp_id", "bigint", required=True),
        Column("sp_start_time", "timestamp_ntz", required=True),
        Column("sp_user_id", "int", required=True),
        Column("sp_level", "string", required=True, max_length=6),
        Column("sp_song_id", "string", required=True, max_length=25),
        Column("sp_artist_id", "string", required=True, max_length=25),
        Column("sp_session_id", "bigint", required=True),
        Column("sp_location", "string"),
        Column("sp_user_agent", "string"),
    ),
    key=("sp_id",),
)

USERS = TableSpec(
    "users",
    (
        Column("u_id", "int", required=True),
        Column("u_first_name", "string", required=True),
        Column("u_last_name", "string", required=True),
        Column("u_gender", "string", required=True, max_length=6),
        Column("u_level", "string", required=True, max_length=6),
    ),
    key=("u_id",),
)

SONGS = TableSpec(
    "songs",
    (
        Column("s_id", "string", required=True, max_length=25),
        Column("s_title", "string", required=True),
        Column("s_artist_id", "string", required=True, max_length=25),
        Column("s_year", "int", required=True),
        Column("s_duration", "decimal(18,0)", required=True),
    ),
    key=("s_id", "s_title", "s_duration"),
)

ARTISTS = TableSpec(
    "artists",
    (
        Column("a_id", "string", required=True, max_length=25),
        Column("a_name", "string", required=True),
        Column("a_location", "string"),
        Column("a_latitude", "decimal(10,0)"),
        Column("a_longitude", "decimal(10,0)"),
    ),
)

TIME = TableSpec(
    "time",
    (
        Column("t_start_time", "timestamp_ntz", required=True),
        Column("t_hour", "smallint", required=True),
        Column("t_day", "smallint", required=True),
        Column("t_week", "smallint", required=True),
        Column("t_month", "smallint", required=True),
        Column("t_year", "smallint", required=True),
        Column("t_weekday", "smallint", required=True),
    ),
    key=("t_start_time",),
)

ANALYTICAL = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
SPECS = {s.name: s for s in (STAGING_EVENTS, STAGING_SONGS) + ANALYTICAL}

# Fact order used for dense ids: every fact column but the id, in table order.
FACT_ORDER = [c for c in SONGPLAYS.names if c != "sp_id"]
