"""Two small monthly trip files and their archives, built by the tests.

The rows are made up for the tests.  They cover an exact repeat, a trip that
crosses midnight into the next week, a negative duration, a NULL station, a
quoted field holding a comma, doubled quotes and a line break, a short record,
one id delivered twice with different values, a NULL id, a late row and a
NULL start time.
"""

import datetime as dt
import io
import zipfile

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
          "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n")

JANUARY = HEADER + (
    "A1,classic,2024-01-06 23:59:59,2024-01-07 00:10:58,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "A1,classic,2024-01-06 23:59:59,2024-01-07 00:10:58,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "A2,classic,2024-01-07 00:00:00,2024-01-07 00:05:00,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "A3,classic,2024-01-07 10:00:50,2024-01-07 10:01:10,Lake,003,Lake,001,41.5,-87.5,41.5,-87.5,member\n"
    "A4,classic,2024-01-07 11:01:30,2024-01-07 11:00:00,,,Park,002,,,41.75,-87.75,member\n"
    "A5,electric,2024-01-08 08:00:00.900,2024-01-08 08:01:00.100,\"Pier, \"\"North\"\"\nGate\",004,"
    "Park,002,41.25,-87.25,41.75,-87.75,casual\n"
    "A6,electric,2024-01-09 09:00:00\n"
    "A7,electric,2024-01-08 09:00:00,2024-01-08 09:20:00,Park,002,Lake,001,41.75,-87.75,41.5,-87.5,casual\n"
    "A7,electric,2024-01-08 09:00:00,2024-01-08 09:21:00,Park,002,Lake,001,41.75,-87.75,41.5,-87.5,casual\n"
    ",docked,2024-01-10 12:00:00,2024-01-10 12:30:00,Park,002,Park,002,41.75,-87.75,41.75,-87.75,casual\n"
)

FEBRUARY = HEADER + (
    "A2,classic,2024-01-07 00:00:00,2024-01-07 00:55:00,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "A3,classic,2024-02-05 07:00:00,2024-02-05 07:09:00,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "B1,classic,2024-01-31 23:50:00,2024-02-01 00:05:00,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
    "B2,classic,,2024-02-02 10:00:00,Lake,001,Park,002,41.5,-87.5,41.75,-87.75,member\n"
)

# A record with a 14th field and one with an unreadable time, made up for the tests.
BAD_EXTRA = HEADER + "C1,classic,2024-03-01 10:00:00,2024-03-01 10:05:00,a,1,b,2,1,2,3,4,member,extra\n"
BAD_TIME = HEADER + ("C2,classic,2024-04-01 10:00:00,2024-04-01 10:05:00,a,1,b,2,1,2,3,4,member\n"
                     "C3,classic,not a time,2024-04-01 10:05:00,a,1,b,2,1,2,3,4,member\n")


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def archives(spark, extra=()):
    """Archive rows for 2024-01 (with decoy members) and 2024-02, plus ``extra`` rows."""
    jan = zip_bytes({"202401-trips.csv": JANUARY,
                     "__MACOSX/._202401-trips.csv": "junk",
                     "readme.txt": "notes",
                     "202312-trips.csv": HEADER + "Z9,classic,2023-12-01 10:00:00\n"})
    feb = zip_bytes({"202402-trips.csv": FEBRUARY})
    rows = [("202401-trips.zip", "2024-01", dt.datetime(2024, 2, 15, 1), jan),
            ("202402-trips.zip", "2024-02", dt.datetime(2024, 3, 15, 1), feb), *extra]
    return spark.createDataFrame(
        rows, "archive_name string, archive_month string, fetched_at timestamp_ntz, content binary")
