"""Small synthetic input tables covering data quality issues and edge cases."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import PurePosixPath

from gaugebook.schemas import (
    HEADER_NAMES,
    METRICS,
    MONTH_COUNTS,
    OBSERVATION_COLUMNS,
    STANDARD_HEADER,
    VALID_RANGES,
)

NAN, INF = math.nan, math.inf
SHARED_ID = "999999-99999"
REGULAR_IDS = [
    "000100-00001",
    "00020000002",
    "0003 ",
    'quote"d, id',
    "",
    "Ünï",
    "～",
    "🌡",
    "unregistered",
]
INVENTORY_HEADER = "ID,Name,Year,Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def build_tables() -> dict[str, list]:
    rng = random.Random(7)
    archive_rows = observations(rng)
    files = observation_files(rng)
    return {
        "observations": archive_rows,
        "observation_files": files,
        "observation_feed": make_feed(rng, archive_rows),
        "stations": stations(),
        "inventory": inventory(),
        "inventory_files": inventory_files(),
        "job_requests": job_requests(rng, [path for path, _, _ in files]),
        "text_files": [
            (f"file:///texts/{i}.txt", text) for i, text in enumerate(make_texts())
        ],
        "documents": [
            (i, text, ["en", "EN", None][i % 3])
            for i, text in enumerate([*make_texts(), None, *make_texts()])
        ],
        "metric_specs": metric_specs(),
    }


def make_observation(station: str | None, day: date, **overrides) -> dict:
    """Build an observation row, deriving the year and month from its date."""
    return {
        "station_id": station,
        "obs_date": day,
        "obs_year": day.year,
        "obs_month": day.month,
    } | overrides


def make_message(
    msg_id: int,
    received_ts: str,
    station: str | None,
    day: str,
    mean_temp: float | None,
    **overrides,
) -> dict:
    """Build a feed message. A ``mean_temp`` of None marks it as a withdrawal."""
    metadata = {
        "message_id": msg_id,
        "received_at": datetime.fromisoformat(received_ts),
        "withdrawn": mean_temp is None,
    }
    return (
        metadata
        | make_observation(station, date.fromisoformat(day), mean_temp=mean_temp)
        | overrides
    )


def weather(rng: random.Random, station: str, day: date, level: float = 50) -> dict:
    """Generate a realistic daily observation for a station, with ``level`` as the baseline temperature."""
    temperature = (
        level
        - 15 * math.cos(day.timetuple().tm_yday / 58)
        + 0.3 * (day.year - 2020)
        + rng.gauss(0, 4)
    )
    return make_observation(
        station,
        day,
        mean_temp=round(temperature, 1),
        mean_dewpoint=round(temperature - rng.uniform(2, 12)),
        mean_pressure=round(rng.gauss(1013, 8), 1),
        mean_windspeed=round(rng.uniform(0, 20), 1),
        max_temp=round(temperature + rng.uniform(3, 12), 1),
        min_temp=round(temperature - rng.uniform(3, 12), 1),
        precipitation=round(max(rng.gauss(0, 0.3), 0), 2),
        temp_count=rng.randint(0, 24),
    )


def maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    """Return the row, occasionally injecting a null, a sentinel value, an outlier or inconsistent fields."""
    corruptions = [
        {rng.choice(list(OBSERVATION_COLUMNS)): None},
        {
            rng.choice(METRICS): rng.choice(
                [NAN, INF, -INF, 9999.9, 999.9, 99.99, -0.0, 0.0, -130.0, 140.0, 140.1]
            )
        },
        {"mean_temp": row["mean_temp"] + rng.choice([-50, 50])},
        rng.choice(
            [
                {"obs_month": 0},
                {"obs_month": 13},
                {"obs_year": row["obs_year"] - 1},
                {"temp_count": -3},
            ]
        ),
        {"min_temp": row["max_temp"], "max_temp": row["min_temp"]},
    ]
    return row | rng.choice(corruptions) if rng.random() < 0.08 else row


def observations(rng: random.Random) -> list[dict]:
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(6 * 365)]
    rows = [
        maybe_corrupt_row(rng, weather(rng, station, day, level=30 + 6 * index))
        for index, station in enumerate(REGULAR_IDS)
        for day in days[index * 90 :]
        if rng.random() < 0.4 / (1 + index % 3)
        and not 400 + 100 * index < (day - days[0]).days < 440 + 105 * index
    ]
    rows += [
        maybe_corrupt_row(
            rng, weather(rng, SHARED_ID, rng.choice(days[::9]), rng.uniform(0, 90))
        )
        for _ in range(2000)
    ]
    rows += rng.sample(rows, 200) + [weather(rng, SHARED_ID, days[9])] * 300
    rows += [
        weather(rng, station, day) | {"mean_temp": 100.1}
        for station in ("stuck", "stuck too")
        for day in days[:800:3]
    ]
    rows += [
        weather(rng, "one x", day) | {"mean_dewpoint": 33.3} for day in days[:800:9]
    ]
    rows += [
        make_observation("slow to clip", days[0], mean_temp=100 / 3**power)
        for power in range(16)
    ]
    rows += [make_observation("slow to clip", days[1], mean_temp=0.0)] * 10
    rows += [
        make_observation("frozen", day, max_temp=7.0, precipitation=0.0)
        for day in days[360:371] + days[372:376]
    ]
    rows += [
        make_observation("frozen", days[365], max_temp=8.0),
        make_observation("frozen", days[366], max_temp=9999.9),
    ]
    rows += [
        make_observation("gaps", days[offset], mean_temp=1.0)
        for offset in (0, 30, 61, 93, 400)
    ]
    rows += [
        make_observation(
            "zeros", days[0], mean_temp=zero, mean_dewpoint=zero, max_temp=NAN
        )
        for zero in (0.0, -0.0)
    ]
    rows += [
        make_observation("once", date(1969, 12, 31), mean_temp=5.0, temp_count=1),
        {},
        {},
    ]
    rows += [
        make_observation("once NaN", days[0], mean_temp=NAN),
        *[make_observation("infinite", days[0], mean_temp=INF)] * 2,
    ]
    rng.shuffle(rows)
    return rows


def to_csv_line(row: dict) -> str:
    return ",".join(
        "" if row.get(column) is None else str(row[column])
        for column in OBSERVATION_COLUMNS
    )


def observation_files(rng: random.Random) -> list[tuple]:
    def make_lines(station: str, year: int, count: int = 40) -> list[str]:
        return [
            to_csv_line(weather(rng, station, date(year, 1, 1) + timedelta(3 * i)))
            for i in range(count)
        ]

    def make_csv(
        lines: list[str],
        header: str = STANDARD_HEADER,
        line_sep: str = "\n",
        suffix: str = "\n",
    ) -> str:
        return line_sep.join([header, *lines]) + suffix

    # Deliberately corrupted lines.
    corrupt_lines = [
        "",
        " ",
        ",,,,,,,,,,,",
        "A,2019-01-01,2019",
        "A,2019-01-01,2019,1,1,2,3,4,5,6,7,8,",
        "A,2019-01-01,2019,1,1,2,3,4,5,6,7,8,checked",
        '"A","2019-07-01",2019,07,"  41.5 ","",+3,-0.0,9999.9,,0.00,007',
        '"a ""b"", c",2019-01-01,2019,1,"12,5",NaN,N/A,41.5*,--,x,1e2,3',
        '"a ""b"", c",2019-01-02,2019,1,1,-0.0,3,4,5,6,7,8',
        '"a ""b"", c",2019-01-03,2019,1,1,0,3,4,5,6,7,8',
        "A ,2019-02-30,2019,2,1,2,3,4,5,6,7,8",
        "#A\\,31/01/2019,2O19,Jul,1,2,3,4,5,6,7,8",
        "A,2019-1-1,2019,13,41.5F,2,3,4,5,6,7,8",
        "A,2019-01-01,2019.0,1,1,2,3,4,5,6,7,8",
        "A,2019-01-01,2018,1,.5,2,3,4,5,6,7,8",
        "A,2019-01-01,2019,1,5.,2,3,4,5,6,7,8",
        "A,2019-01-01,2019,1,1,2,3,4,5,6,7,8.5",
        "A,2019-01-01,2019,1,1,2,3,4,5,6,7,99999999999999999999999",
        "NaN once,2019-01-01,2019,1,NaN,NaN,3,NaN,5,6,NaN,8",
        *["NaN twice,2019-01-01,2019,1,NaN,NaN,3,NaN,5,6,NaN,8"] * 2,
        *["infinite,2019-01-01,2019,1,Infinity,2,3,1e999,5,6,-inf,8"] * 2,
    ]
    stuck_sensor_lines = ["stuck,2018-03-01,2018,3,9999.9,0.1,0.1,999.9,0.1,0.1,0.1,8"]
    reordered_header = "id,Date,MONTH,Year,Mean_Dewpoint,Mean_Temp,Snow Depth,Mean_Temp"
    contents_by_path = {
        "s3a://days.example/a.csv": make_csv(
            make_lines("000100-00001", 2019), line_sep="\r\n", suffix="\r\n"
        ),
        "s3a://days.example/a_older.csv": make_csv(
            make_lines("000100-00001", 2019) + make_lines("000100-00001", 2020, 3),
            line_sep="\r",
        ),
        "s3a://days.example/b.csv": make_csv(
            make_lines("00020000002", 2031), suffix=""
        ),
        "s3a://days.example/～.csv": make_csv(make_lines(SHARED_ID, 2020)),
        "s3a://days.example/🌡.csv": make_csv(make_lines(SHARED_ID, 2020) * 2),
        "s3a://days.example/dirty.csv": make_csv(
            corrupt_lines + stuck_sensor_lines * 3, suffix="\n\n"
        ),
        "s3a://days.example/stuck.csv": make_csv(stuck_sensor_lines * 7),
        "s3a://days.example/header only.csv": make_csv([], suffix=""),
        "s3a://days.example/empty.csv": "",
        "s3a://days.example/blank first line.csv": "\n"
        + make_csv(make_lines("B", 2019, 2)),
        "s3a://days.example/no header.csv": "\n".join(make_lines("B", 2019, 2)),
        "s3a://days.example/lower.csv": make_csv(
            corrupt_lines, header=STANDARD_HEADER.lower()
        ),
        "s3a://days.example/wider.csv": make_csv(
            make_lines("B", 2019, 2), header=STANDARD_HEADER + ",Snow Depth,"
        ),
        "s3a://days.example/spaced.csv": make_csv(
            make_lines("B", 2019, 2), header=STANDARD_HEADER.replace(",Y", ", Y")
        ),
        "s3a://days.example/swapped.csv": make_csv(
            ['C,x,3,2019,1,"2.5",4,9', "C,x,3,2019,1,141,6", "C,x"],
            header=reordered_header,
        ),
        "s3a://days.example/quoted.csv": make_csv(
            ['x,"E",2019,1,2.5'], header='"A, B","ID","Year",Month,"Mean_Temp"'
        ),
        "S3A://days.example/upper.csv": make_csv(make_lines("D", 2019, 2)),
        "file:///mirror/local.csv": make_csv(make_lines("D", 2019, 2)),
    }
    contents_by_path["s3a://days.example/resent/a.csv"] = contents_by_path[
        "s3a://days.example/a.csv"
    ].replace("\r\n", "\n")
    contents_by_path["s3a://days.example/resent/dirty again.csv"] = contents_by_path[
        "s3a://days.example/dirty.csv"
    ]
    timestamps = {
        "a_older": datetime(2025, 1, 31, 23, 59, 59),
        "dirty": datetime(2025, 1, 5),
        "lower": datetime(2025, 1, 5),
    }
    return [
        (path, timestamps.get(PurePosixPath(path).stem, datetime(2025, 2, 1)), content)
        for path, content in contents_by_path.items()
    ]


def make_feed(rng: random.Random, archive_rows: list[dict]) -> list[dict]:
    rows = []
    for message_id in range(100, 1100):
        if rng.random() < 0.2:
            existing_row = rng.choice(archive_rows)
            station = existing_row.get("station_id")
            day = existing_row.get("obs_date") or date(2020, 2, 29)
        else:
            station = rng.choice([*REGULAR_IDS, *[SHARED_ID] * 5])
            day = date(2025, 1, 1) + timedelta(rng.randrange(100))
        received_at = max(
            datetime.combine(day, datetime.min.time()), datetime(2025, 1, 1)
        )
        received_at += timedelta(
            days=rng.choice([-3, 1, 1, 1, 1, 7, 8, 20]), seconds=rng.randrange(86400)
        )
        metadata = {
            "message_id": message_id,
            "received_at": received_at,
            "withdrawn": rng.random() < 0.1,
        }
        rows.append(metadata | maybe_corrupt_row(rng, weather(rng, station, day)))
    rows += [
        make_message(1, "2025-02-07 23:59:59", "edge", "2025-01-31", 1.0),
        make_message(2, "2025-02-08 00:00:00", "edge", "2025-01-31", 2.0),
        make_message(3, "2025-01-02 00:00:00", "once", "1969-12-31", None),
        make_message(4, "2025-01-02 00:00:00", "far ahead", "2031-01-01", 3.0),
        make_message(
            5, "2025-01-02 00:00:00", "one x", "2025-01-01", 3.0, mean_dewpoint=30.0
        ),
        make_message(6, "2025-05-08 00:00:00", None, "2025-05-07", 4.0, obs_date=None),
    ]
    rows += rng.sample(rows, 80) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def stations() -> list[tuple]:
    return [
        ("000100-00001", 'NORTH "POLE", UPPER', "XA", 90.0, 180.0, 0.0, "00020000002"),
        ("00020000002", "NEAR THE POLE ", "XA", 89.9, -177.0, 120.0, "0000 retired"),
        ("0003 ", None, "xa", 10.0, 179.95, 2200.0, "0003 "),
        ('quote"d, id', "ÇOZÜRA", None, 10.0, -179.95, 15.0, ""),
        ("", "", "", 10.0, -179.95, -500.0, "Ünï"),
        ("Ünï", "RING", "XB", -0.0, -5.0, 9000.0, 'quote"d, id'),
        ("～", "WAVE", "XB", -0.1, -5.1, -999.9, "🌡"),
        ("🌡", "GLASS", "XB", -90.0, 0.0, 2800.0, None),
        ("stuck", "STUCK", "XB", NAN, 0.0, NAN, "0000 retired"),
        (SHARED_ID, "MOVING", None, -999.0, -999.0, None, None),
        ("silent", "NO DATA", "XC", None, None, None, "nowhere"),
    ]


def inventory() -> list[dict]:
    def make_row(station: str | None, year: int | None, counts: list) -> dict:
        return {"station_id": station, "inv_year": year} | dict(
            zip(MONTH_COUNTS, counts, strict=False)
        )

    return [
        *(
            make_row("000100-00001", year, [700] * 12)
            for year in (2010, 2011, 2013, 2014, 2015, 2015, 2017, 2019)
        ),
        make_row("000100-00001", 2016, [700] * 11 + [0]),
        make_row("00020000002", 2019, [5] * 6),
        make_row("00020000002", 2019, [None] * 6 + [5] * 6),
        make_row("0003 ", 2020, []),
        make_row("Ünï", 2021, [-5, 5, 0]),
        make_row(SHARED_ID, 2020, [2**31 - 1] * 12),
        make_row(None, 2020, [1]),
        make_row("0003 ", None, [1]),
    ]


def inventory_files() -> list[tuple]:
    # A mix of valid and deliberately corrupted lines.
    lines = [
        '00020000002,"NEAR, ""THE"" POLE",2019,' + ",".join(["5"] * 12),
        "0003 ,ÇOZÜRA ,2020,n/a,,1.5",
        "Ünï,RING,2021,1,2,3,4,5,6,7,8,9,10,11,12,surplus",
        "",
        "new,,2022,-1,007",
        "new,,2022,-1,007",
        ',"",2O22',
        ",,,",
    ]
    contents = [
        "\r\n".join([INVENTORY_HEADER, *lines]),
        "any first line\r" + lines[4] + "\r",
        INVENTORY_HEADER,
        "",
    ]
    return [
        (f"file:///inventory/{i}.csv", content) for i, content in enumerate(contents)
    ]


def job_requests(rng: random.Random, paths: list[str]) -> list[tuple]:
    jobs = [
        "average_by_year",
        "average_by_month",
        "stdev_by_year",
        "stdev_by_month",
        "least_squares",
    ] * 3
    edge_case_columns = ["MEAN_TEMP", "mean_windspeed", "Mean_Temp ", "Humidity", None]
    columns = [*HEADER_NAMES.values(), *["Mean_Temp"] * 8, *edge_case_columns]
    paths = [*paths, *paths[5:7] * 6, None, "s3a://absent"]
    return [
        (
            request_id,
            datetime(2025, 4, 1),
            rng.choice([*jobs, "Average_By_Year", None]),
            rng.choice([*REGULAR_IDS, *[SHARED_ID] * 6, "stuck", "once", "0003", None]),
            rng.choice(columns),
            rng.choice(columns),
            rng.choices(paths, k=rng.randrange(6)) if request_id % 20 else None,
        )
        for request_id in range(400)
    ]


def make_texts() -> list[str]:
    return [
        "",
        "\n",
        "   ",
        "a  b\na b  \n a\n\n   \na\tb \n",
        "no final break",
        "crlf\r\ncr\rlf\n\r\n\r",
        "two\n\n",
        "Case case CASE case, caf\u00e9 cafe\u0301 no\u00a0break\u00a0 line\u2028separator ～ 🌡 a: 1 \\n",
        " ".join(f"w{i % 150}" for i in range(1000)),
    ]


def metric_specs() -> list[tuple]:
    sentinels = {"mean_windspeed": 999.9, "precipitation": 99.99}
    return [
        (
            name,
            HEADER_NAMES[name],
            "unit",
            sentinels.get(name, 9999.9),
            *VALID_RANGES[name],
        )
        for name in METRICS
    ]
