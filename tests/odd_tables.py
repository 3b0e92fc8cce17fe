"""Edge-case rows appended to the sample tables. All malformed text here is synthetic test data."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table

NOON = "2025-03-05 12:00:00"

EDGE_CASE_LINES = [
    None,
    "",
    " \t\r\n",
    " ",
    ",,,",
    f"{NOON},error",
    f"{NOON},error,",
    f"{NOON},error,,x",
    f"{NOON},error,a,b",
    f"{NOON},error,x,,",
    f"{NOON},error,x,\n",
    f"{NOON},,x",
    f"{NOON},ErRoR,\n",
    f"{NOON},error\n,x",
    f"{NOON}, error,x",
    f'{NOON},error,"quoted" \\ back\\nslash\r\nsecond line  😀 \x00 ] [',
    f'{NOON},error,x\n{{"index":{{"_index":"other"}}}}',
    f"{NOON},error,٣ digits 007",
    f"{NOON}\n,error,x",
    "2025-03-05 12:00:60,error,x",
    "2025-02-29 12:00:00,error,x",
    "2024-02-29 23:59:59,error,x",
    "٢٠٢٥-03-05 12:00:00,error,x",
    "2025-13-32 24:0:0.5,error,x",
    " \t2025-3-5 12:0:0Z,ERROR,x",
    "2025-00-00 0:0:123,error,x",
    "0000-13-1 0:0:0,error,x",
    "0001-1-0 0:0:0,error,x",
    "9999-12-31 23:59:60,error,x",
    "1969-12-31 23:59:58,error,x",
    "1582-10-10 00:00:01,error,x",
    "2025-03-09 02:30:00,warn,an hour that some zones skip",
]

EDGE_CASE_BODY_INDEXES = [
    "people_v2",
    "people_v3",
    "access_log_20250227",
    "access_log_20250228",
    "access_log_aggs_20250227",
]
EDGE_CASE_BODIES = [
    '{"age":47.0,"score":3,"active":"true","name":"\\u00e9\\n"}',
    '{"age":1e3,"score":1e3,"Info":"x","home":[{"town":"x"}]}',
    '{"age":-9223372036854775808,"home":{"town":5,"zone":null}}',
    '{"age":9223372036854775808,"home.town":"flat","home":"x"}',
    ' {"n\\u0061me":"escaped key"}\n',
    '{"name":"x"} trailing',
    '{"name":"x"},{"name":"y"}',
    "{'name':'x'}",
    '[{"name":"x"}]',
    '"text"',
    "null",
    "{}",
    None,
    '{"content":"x","type":"ERROR","time":"2025-02-30T00:00:00.000Z"}',
    '{"content":"x","type":"error","time":"2025-02-27T24:00:00.000Z"}',
    '{"content":"x","type":"error","time":"2025-02-27T08:15:00Z"}',
    '{"content":"x","type":"error","time":"1969-12-31T23:59:59.999Z","uuid":7}',
    '{"content":5,"type":"","time":"2025-02-27T08:15:00.000Z"}',
    '{"time":"2025-02-27 08:15:01","interval":5000,"count":-2}',
    '{"time":"2025-02-27 08:15:05","interval":5000.0,"count":2}',
    '{"time":"2025-02-27 08:15:10","interval":5000,"count":"2"}',
]

EDGE_CASE_PAYLOADS = [
    "-1,a",
    "-2001,b",
    "-1,😀",
    "+12,,x",
    "007,x,,",
    "1000,",
    " 12,x",
    "12 ,x",
    "1.0,x",
    ",x",
    "",
    "5\n,x",
    "5,\n",
]
EXTREME_PAYLOADS = [
    f"{2**63},x",
    f"{-(2**63)},low",
    f"{2**63 - 1},high",
    f"{2**63 - 2},near",
    "0,after",
]

EDGE_CASE_ROWS = {
    "access_log": [
        (99, -1, datetime(2025, 3, 3), "", "1969-12-31 23:00:00,error,first of all"),
        *(
            (99, n, datetime(2025, 3, 9, 3, 0, 0, n), None, line)
            for n, line in enumerate(EDGE_CASE_LINES)
        ),
        *(
            (98, 2**40 + n, datetime(2025, 3, 5, 12), None, f"{NOON},error,tied")
            for n in range(12)
        ),
    ],
    "timed_events": [
        *(
            (n - 100, time, None, None)
            for n, time in enumerate(
                [-20001, -14001, -14000, -13999, -20000, -1, -10001]
            )
        ),
        *((n - 50, 0, 1, 2**31 - 1) for n in range(11)),
    ],
    "live_events": [
        (-n, n // 3 * 999 - 3000, time, None, None)
        for n, time in enumerate([-9, -7001, 0, -1, 7000], 1)
    ],
    "int_elements": [
        (n - 100, value)
        for n, value in enumerate([None, -(2**31), *[-3] * 11, 2**31 - 1])
    ],
    "payload_lines": [
        *enumerate(EDGE_CASE_PAYLOADS, -100),
        *enumerate(EXTREME_PAYLOADS, 2**62),
    ],
    "people": [(None, None, None), ("", " a\nb ", -1), ("", " a\nb ", -1)],
    "index_docs": [
        (f"odd-{n}", index, 9, "odd", 1, False, body)
        for index in EDGE_CASE_BODY_INDEXES
        for n, body in enumerate(EDGE_CASE_BODIES)
    ],
    "alert_rules": [
        (1, "ERROR", "", 7, 0),
        (2, "", None, 2**31 - 1, -1),
        (3, "error", None, -5, 0),
    ],
    "events": [
        (1, None, None, "error", None, None),
        (1, datetime(1969, 12, 31, 23, 30), None, "ERROR", None, None),
    ],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    for name, records in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, make_arrow_table(records, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    for name in ("index_mappings", "oncall_incidents"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
