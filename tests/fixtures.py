"""Small input rows built by the tests.

All names, ids and values are made up for the tests.  The events cover an
exact duplicate, quoted and bare integers, an empty user id, a level change,
an unknown key, a case-variant page, a song missing from the catalogue and
year boundaries of ISO weeks; the songs give one artist two attribute sets
and repeat one song.
"""

from __future__ import annotations

EVENT_LINES = [
    '{"artist":"Amber Coast","auth":"Logged In","firstName":"Ada","gender":"F","itemInSession":0,"lastName":"Reed","length":200.25,"level":"free","location":"Northtown","method":"PUT","page":"NextSong","registration":1.54E12,"sessionId":10,"song":"First Light","status":200,"ts":1546214399999,"userAgent":"ua-1","user_id":"7"}',
    '{"artist":"Amber Coast","auth":"Logged In","firstName":"Ada","gender":"F","itemInSession":0,"lastName":"Reed","length":200.25,"level":"free","location":"Northtown","method":"PUT","page":"NextSong","registration":1.54E12,"sessionId":10,"song":"First Light","status":200,"ts":1546214399999,"userAgent":"ua-1","user_id":"7"}',
    '{"artist":"Zoë Field","firstName":"Ada","gender":"F","lastName":"Reed","length":180.0,"level":"paid","page":"NextSong","sessionId":11,"song":"Rain","ts":1546214400123,"user_id":"7"}',
    '{"artist":"Nobody","firstName":"Bo","gender":null,"lastName":"Lind","length":99.0,"level":"free","page":"NextSong","sessionId":12,"song":"Unlisted","ts":1546214400123,"user_id":8}',
    '{"auth":"Logged Out","level":"free","page":"Home","sessionId":14,"ts":1546214500000,"user_id":""}',
    '{"firstName":"Cy","lastName":"Moor","level":"free","page":"Home","sessionId":15,"ts":1546214600000,"user_id":"9","extra":{"a":1}}',
    '{"firstName":"Bo","lastName":"Lind","level":"paid","page":"nextsong","sessionId":12,"ts":1546214700000,"user_id":"8"}',
    '{"artist":"Amber Coast","firstName":"Bo","lastName":"Lind","length":245.5,"level":"free","page":"NextSong","sessionId":13,"song":"First Light","ts":1609459200000,"user_id":"8"}',
]

EVENT_FILES = ["log_data/2018/12/a.json"] * 7 + ["log_data/2021/01/b.json"]

SONG_DOCS = [
    ("song_data/A/A/1.json", '{"artist_id":"AR1","artist_latitude":59.5,"artist_location":"Oslo","artist_longitude":10.75,"artist_name":"Amber Coast","duration":200.25,"num_songs":1,"song_id":"SO1","title":"First Light","year":2004}'),
    ("song_data/A/B/2.json", '{\n  "artist_id":"AR1","artist_latitude":null,"artist_location":"","artist_longitude":null,\n  "artist_name":"Amber Coast","duration":245.5,"num_songs":1,"song_id":"SO2","title":"First Light","year":0\n}'),
    ("song_data/B/A/3.json", '{"artist_id":"AR2","artist_latitude":null,"artist_location":null,"artist_longitude":null,"artist_name":"Zoë Field","duration":180.0,"num_songs":1,"song_id":"SO3","title":"Rain","year":1999}'),
    ("song_data/B/B/4.json", '{"artist_id":"AR2","artist_latitude":null,"artist_location":null,"artist_longitude":null,"artist_name":"Zoë Field","duration":180.0,"num_songs":1,"song_id":"SO3","title":"Rain","year":1999}'),
]

EVENT_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "user_id",
]
EVENT_PATHS = ["$['" + k + "']" for k in EVENT_KEYS]


def line_rows(lines=EVENT_LINES, files=EVENT_FILES):
    counters = {}
    rows = []
    for f, line in zip(files, lines):
        counters[f] = counters.get(f, 0) + 1
        rows.append((f, counters[f], line))
    return rows


def lines_df(spark, lines=EVENT_LINES, files=EVENT_FILES):
    return spark.createDataFrame(line_rows(lines, files), "file_path string, line_no int, line string")


def docs_df(spark, docs=SONG_DOCS):
    return spark.createDataFrame(docs, "file_path string, doc string")
