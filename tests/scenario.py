"""A small master table and a feed with one case per rule. All personal data is synthetic."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedrecon.sources.storage import Location
from feedrecon.sources.tables import SCHEMAS, create_local_df

AS_OF = datetime(2021, 6, 15)
HEADER = "SS,LN,FN,DB,G,F_DOD,SRC,Q_FACTOR"

# EXPECT and WHY give each row's expected outcome and reason; readers treat them as extra columns.
FEED = f"""\
{HEADER},EXPECT,WHY
900000001,Alder,A,1940-01-01,F,2021-05-01,S1,100,auto_entered,the plain case
900000002,Birch,B,1941-01-01,M,2021-05-02,S1,90,,a lower score
900000002,Birch,B,1941-01-01,M,5/3/2021,S2,100,auto_entered,the best score wins
1234,Cedar,C,1942-01-01,F,20210504,S1,100,auto_entered,lost its leading zeros
000001234,Cedar,C,1942-01-01,F,2021-05-05,S2,80,,the same person once padded
900000004,Elm,D,1943-01-01,M,2021-05-06,S1,100,already_entered,two records with other dates
900000005, Fir ,E,1944-01-01,F,2021-05-07,S1,95,not_entered,a low score
900000006,Gum,F,1945-01-01,M,2019-01-01,S1,100,not_entered,a stale date
900000007,Hazel,G,1946-01-01,F,2021-05-08,S1,70,already_entered,uncertain but known
900000008,Ivy,H,1947-01-01,M,2021-05-09,S1,100,failed,unknown to the master
900000009,Larch,I,1948-01-01,F,2020-06-15,S1,100,auto_entered,exactly at the age limit
900000010,Maple,J,1949-01-01,M,junk,S1,100,unrouted,certain but without a date
900000011,"Oak, Jr",K,1950-01-01,F,2021-05-10,S1,,not_entered,no score
900000012,Pine,L,1951-01-01,M,2021-09-01,S1,100,auto_entered,a date in the future
900000013,Rowan,M,1952-01-01,F,2021-05-11,S1,100,entered_no_date,entered without a date
,Spruce,N,1953-01-01,M,2021-05-12,S1,100,,no key
,Spruce,N,1953-01-01,M,2021-05-12,S1,100,,no key again
9000000011,Teak,O,1954-01-01,F,2021-05-13,S1,100,failed,too long and never cut
900000014,Yew,P,1955-01-01,M,2021-05-14,S1,90,not_entered,a tie goes to the first row
900000014,Yew,P,1955-01-01,M,2021-05-15,S2,90,,loses the tie
"""

EXPECTED_OUTCOMES = sorted(
    (line.split(",")[0].zfill(9), outcome)
    for line in FEED.splitlines()[1:]
    if (outcome := line.split(",")[-2])
)

# rec_no, ssn, died, entered_date, inactive_file_date
_MASTER_RECORDS_CSV = """\
1,900000001,,,2021-01-01
2,900000002,,,2021-06-01
3,000001234,2001-01-01,,
4,900000004,2021-04-30,2021-05-20,2021-06-01
5,900000004,2021-04-29,2021-05-21,
6,900000005,,,
7,900000006,,,
8,900000007,2021-05-08,2021-05-22,
9,900000009,,,
10,900000010,,,
11,900000012,,,
12,900000013,,2021-05-23,
13,900000098,,2021-01-01,
14,900000099,2021-03-01,2021-06-14 12:00:00,2021-04-01
15,900000097,2021-03-01,2021-06-14 00:00:00,2021-04-01
16,900000013,,,
17,900000001,,,
18,900000001 ,,,
"""

EXPECTED_WRITTEN_RECORDS = [(1,), (2,), (3,), (9,), (11,), (17,)]


def records(spark: SparkSession) -> DataFrame:
    """Return the initial master records, before any reconciliation run."""
    rows = [
        (
            int(rec_no),
            ssn,
            *(datetime.fromisoformat(text) if text else None for text in dates),
        )
        for rec_no, ssn, *dates in (
            line.split(",") for line in _MASTER_RECORDS_CSV.splitlines()
        )
    ]
    return create_local_df(spark, rows, SCHEMAS["person_records_prior"]).coalesce(1)


def make_feed_csv(*reports: str) -> str:
    """Build feed CSV text from reports, each formatted as ``ssn date score``."""
    lines = ("{},Made,Up,,,{},S1,{}".format(*report.split()) for report in reports)
    return "\n".join([HEADER, *lines, ""])


def drop(folder: Location, name: str, text: str) -> Location:
    """Write a text file under a local folder and return its path."""
    path = Path(folder.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return folder / name
