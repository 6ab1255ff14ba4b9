"""Tables from arbitrary CSV files; the files are made up for the test."""

import datetime as dt
from starloom.sources.csv_folder import load_csv_files
from starloom.sources.tables import ModelStore

FILES = {
    "in/types.csv": "flag,n,x,day,at,text,none,n\nTRUE,-1,1,2024-02-29,2024-01-01 00:00:00,a,,1\nfalse,,2.5e3,2023-01-01,2024-01-01 23:59:59,\"\",,x\n",
    "in/mixed.csv": "a;b;c;d;e;f\n1;1;true;2024-01-01;2023-02-29;99999999999999999999\n2.5;x;1;2024-01-01 00:00:00;2024-01-01;1\n1;2\n",
    "in/other/mixed.csv": "a;b;c;d;e;f\r\n3;1;true;2024-01-01;2023-02-29;1e3\r\n1.0;x;1;2024-01-01 00:00:00;2024-01-01;1\r\n",
    "in/header.csv": "id,\"two\nlines\"\n",
    "in/empty.csv": "",
    "in/notes.txt": "a,b\n1,2\n",
}


def test_each_file_becomes_a_typed_table(spark, scratch):
    rows = [(path, bytearray(text.encode("utf-8"))) for path, text in FILES.items()]
    files = spark.createDataFrame(rows, "path string, content binary")
    store = ModelStore(spark, f"{scratch}/tables")
    for _ in range(2):  # a second run replaces the tables
        found = load_csv_files(store, files).orderBy("path", "position").collect()
    kinds = {}
    for r in found:
        kinds.setdefault(r.path, []).append((r.column_name, r.column_type, r.table_rows, r.non_null_values))
    mixed = [(c, k, 2, 2) for c, k in zip("abcdef", ["double", "string", "string", "string", "string", "double"])]
    assert kinds == {
        "in/types.csv": [("flag", "boolean", 2, 2), ("n", "bigint", 2, 1), ("x", "double", 2, 2), ("day", "date", 2, 2),
                         ("at", "timestamp_ntz", 2, 2), ("text", "string", 2, 2), ("none", "string", 2, 0), ("n", "string", 2, 2)],
        "in/mixed.csv": mixed, "in/other/mixed.csv": mixed,
        "in/header.csv": [("id", "string", 0, 0), ("two\nlines", "string", 0, 0)],
    }
    assert {r.table_name for r in found} == {"types", "mixed", "header"}
    assert sorted(map(tuple, store.read("in/mixed.csv").select("a", "f").collect())) == [(1.0, 1e20), (2.5, 1.0)]
    assert store.read("in/other/mixed.csv").count() == 2 and store.read("in/header.csv").count() == 0
    typed = store.read("in/types.csv").where("flag").first()
    assert tuple(typed) == (True, -1, 1.0, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1), "a", None, "1")
    assert [(r.path, r.record_number, r.raw_record) for r in store.read("quarantine").collect()] == [("in/mixed.csv", 3, "1;2")]
