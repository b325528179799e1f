"""Small edge-case tables: nulls, duplicates, ties, hot keys, boundary timestamps and malformed payloads.

All names, addresses and corrupt values in this module are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import wire
from tests.support.folders import EPOCH, MIDNIGHT, at, to_epoch_millis

TOPICS = ["main", "main", "Main", 'q"uo\\te', "zürich/a=b", "🙂", "～"]
PARTITIONS = [0, 2, 10]
GROUPS = ["risk-scoring", "Risk-Scoring", "lake-ingest", 'tab\t"é"']
CUSTOMERS = (
    ["hot"] * 12
    + ["7", "007", " 7", "é", "é", "Hot", ""]
    + [f"c{n}" for n in range(17)]
)
DAY = 86_400
HISTORY_START = datetime(2025, 3, 1, tzinfo=timezone.utc)

CORRUPT_VALUES = [
    bytes.fromhex(hex_string)
    for hex_string in (
        "00",
        "0000000001",
        "000000000102",
        "00000000010280",
        "000000000101220175",
        "00000000010602",
        "0000000001808080",
        "12050A01",
        "2202C328",
        "07",
        "0C",
        "0000000001020400",
        "000000000100FF",
        "28",
    )
]
EDGE_CASE_VALUES = [
    bytes.fromhex(hex_string)
    for hex_string in (
        "",
        "1200",
        "2201757801",
        "220175220164",
        "000000000100",
        "2005",
        "7B08017C220163",
        "12030A013712032A0178",
    )
]
INVALID_IMAGES = [
    "",
    " ",
    "null",
    "7",
    '"x"',
    '[{"id":"hot"}]',
    '{"id":"hot"',
    '{"id":"hot"} x',
    '{"id":"hot"}}',
    "{'id':'hot'}",
]
EDGE_CASE_IMAGES = [
    "{}",
    '{"id":7,"status":true,"credit_limit":"12"}',
    '{"id":null,"ID":"c1","a.b":"dotted","":"unnamed"}',
    ' { "status" : "spaced" , "id" : "c2" , "credit_limit" : 3 } ',
    '{"id":"c3","notes":"\\":1.50, \\u00e9","email":5}',
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " \t\n",
    "{}",
    '{"main":{}}',
    '{"main":',
    '{"main":{"x":1}}',
    '{"main":{"0":1.0}}',
    '{"main":{"0":"1"}}',
    '{"main":{"0":null}}',
    '{"main":null}',
    '{"main":{"2147483648":1}}',
    '{"main":{"0":9223372036854775808}}',
    '{"main":{" 0":1}}',
    '{"main":{"0":1}} {}',
    '[{"main":{"0":1}}]',
    "null",
    '{"main":{"0":1,"0":2,"2":4294967400}}',
    '{"main":{"0":1},"gone":{"-1":-5},"main":{"10":65540}}',
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    landed_changes = _generate_landed_changes(rng)
    records = _generate_log_records(rng)
    topic_samples, group_samples = _generate_samples(rng)
    runs = _generate_load_runs(rng)
    tables = {
        "log_records": records,
        "offset_commits": _with_duplicates(rng, _generate_offset_commits(rng, records)),
        "landed_changes": _with_duplicates(rng, landed_changes),
        "offset_snapshots": _generate_offset_snapshots(rng, landed_changes),
        "topic_samples": _with_duplicates(rng, topic_samples),
        "group_samples": _with_duplicates(rng, group_samples),
        "outbox_envelopes": _with_duplicates(rng, _generate_outbox(rng)),
        "load_jobs": _generate_load_jobs(rng),
        "load_runs": runs,
        "send_attempts": _with_duplicates(rng, _generate_send_attempts(rng, runs)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 20


def _maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _generate_offsets(rng, count):
    """Yield increasing offsets per partition, with gaps, crossing word, block, chunk and 32-bit boundaries."""
    last_offsets = {}
    for _ in range(count):
        partition = (
            ("main", 0)
            if rng.random() < 0.35
            else (rng.choice(TOPICS), rng.choice(PARTITIONS))
        )
        start = {0: -1, 2: 2**32 - 10, 10: 65_520}[partition[1]]
        last_offsets[partition] = (
            last_offsets.get(partition, start)
            + rng.choices([1, 2, 63, 4_096, 2**21], [60, 5, 1, 1, 1])[0]
        )
        yield *partition, last_offsets[partition]


def _image(rng, customer_id):
    customer_emails = [f" {customer_id}@X.test", f"{customer_id}@x.test"]
    return {
        "id": _maybe_null(rng, customer_id, 0.05),
        "email": rng.choice(
            [None, "", " \t", "É@X.test", "é@x.test", "T1"]
            + [None] * 30
            + customer_emails * 9
        ),
        "status": rng.choice([None, "", "ACTIVE", "ACTIVE", "active", "CLOSED"]),
        "credit_limit": rng.choice([None, 0.0, 5000.0, 5000.0, 12.35, -0.5]),
        "payload_padding": rng.choice([None] * 9 + ["", "xy", "p" * 1_100]),
        "marketing_opt_in": rng.choice([None, None, None, False, True]),
        "risk_score": rng.choice([None] * 5 + [0, -3, 2**31 - 1]),
        "tax_id": rng.choice([None] * 150 + ["", "T1", "t1", "T2"]),
        "notes": rng.choice([None] * 6 + ['a "b" \\ c\n\td', "naïve 🙂   /"]),
    }


def _generate_envelope(rng, timestamp):
    customer_id = rng.choice(CUSTOMERS)
    delay_ms = rng.choices(
        [0, 59_999, -60_000, -60_001, 3 * DAY * 1000], [20, 3, 1, 1, 3]
    )[0]
    boundary_ts_ms = rng.choice(
        [
            None,
            0,
            -1,
            1_741_000_000,
            -62_135_596_800_000,
            253_402_300_799_999,
            2**63 - 1,
            -(2**62),
        ]
    )
    source = {
        "version": rng.choice([None, "", "1.0"]),
        "db": rng.choice(["SHOP"] * 12 + [None, "a/b=c%2F"]),
        "schema": rng.choice(["APP"] * 20 + [None]),
        "table": rng.choice(["CUSTOMERS"] * 8 + ["customers", None, "ÉTÉ $OLD"]),
        "scn": rng.choice([None, "17", "n/a"]),
        "commit_scn": rng.choice([None, 0, -4, 2**40] + list(range(1, 40))),
    }
    return {
        "before": rng.choice(
            [None, {}, _image(rng, rng.choice(CUSTOMERS))]
            + [_image(rng, customer_id)] * 7
        ),
        "after": rng.choice(
            [None, None, {}, {"id": customer_id}] + [_image(rng, customer_id)] * 8
        ),
        "source": rng.choice([None, {}] + [source] * 18),
        "op": rng.choice(
            ["u"] * 8 + ["c", "c", "r", "d", "d", "d", "D", "x", "", None]
        ),
        "ts_ms": (
            boundary_ts_ms
            if rng.random() < 0.08
            else to_epoch_millis(timestamp) - delay_ms
        ),
        "transaction_id": rng.choice([None, "", "tx 1", "TX", "tx", "t2", "t3"]),
    }


def _generate_log_records(rng):
    rows, sent_by_partition = [], {}
    for index, (topic, partition, offset) in enumerate(_generate_offsets(rng, 600)):
        jitter = rng.choices(
            [0, 0.000_001, -0.000_001, 0.250_7, -90, 7 * DAY, -7 * DAY],
            [60, 6, 6, 20, 4, 1, 1],
        )[0]
        log_ts = at((index // 8 - 40) * 30 + jitter)
        envelope = _generate_envelope(rng, log_ts)
        version = rng.choice([1, 1, 2, 3])
        if envelope["after"]:
            envelope["after"].update(
                sales_region="north",
                credit_days=30,
                credit_limit=rng.choice([1e7, 1e-4, 0.001, 7.0]),
            )
        payload = wire.encode(envelope, wire.envelope_fields(version))
        framed = wire.frame(
            payload,
            rng.choice([version] * 5 + [99, -2]),
            rng.choice([(2,)] * 4 + [(), (300, 1), (0,) * 70]),
        )
        value = rng.choice(
            [payload] * 9
            + [framed] * 6
            + [
                None,
                rng.choice(EDGE_CASE_VALUES),
                payload[:-1],
                *rng.sample(CORRUPT_VALUES, 2),
            ]
        )
        key = rng.choice(
            [None, b"", b"\xff\x00"]
            + [customer_id.encode() for customer_id in CUSTOMERS]
        )
        if (topic, partition) in sent_by_partition and rng.random() < 0.15:
            key, value, original_ts = rng.choice(sent_by_partition[topic, partition])
            log_ts = rng.choice(
                [
                    log_ts,
                    log_ts,
                    at(7 * DAY, original_ts),
                    at(7 * DAY + 0.000_001, original_ts),
                ]
            )
        sent_by_partition.setdefault((topic, partition), []).append(
            (key, value, log_ts)
        )
        content_type = {"key": "content-type", "value": b"application/x-protobuf"}
        headers = rng.choice(
            [
                None,
                [],
                [content_type],
                [
                    content_type,
                    None,
                    {
                        "key": "content-type",
                        "value": rng.choice([None, "tëxt".encode()]),
                    },
                ],
                [{"key": "Content-Type", "value": b"x"}, {"key": None, "value": None}],
            ]
        )
        rows.append(
            {
                "topic": topic,
                "log_partition": partition,
                "log_offset": offset,
                "log_ts": log_ts,
                "timestamp_type": rng.choice([0, 1]),
                "record_key": None if topic == "🙂" and partition == 2 else key,
                "record_value": value,
                "headers": headers,
            }
        )
    return rows


def _generate_offset_commits(rng, records):
    consumed_records = [
        row
        for row in records
        if row["topic"] in ("main", 'q"uo\\te')
        and row["log_partition"] != 10
        or row["log_offset"] == 65_521
    ]
    rows = []
    for index in range(150):
        record = rng.choice(consumed_records)
        rows.append(
            {
                "commit_seq": index * 3_000 - 70_000,
                "consumer_group": (
                    GROUPS[0]
                    if record["log_partition"] == 10
                    else rng.choice(GROUPS[:3])
                ),
                "topic": record["topic"],
                "log_partition": record["log_partition"],
                "next_offset": record["log_offset"]
                + rng.choice([0, 1, 1, 1, 2, -70_000, 10**7]),
                "committed_at": at(
                    (index // 6 - 14) * 90 + rng.choice([0, 0, 0, 0.250_7, -300])
                ),
            }
        )
    return [
        *rows,
        {**rows[0], "commit_seq": 10**12, "consumer_group": GROUPS[3], "topic": "gone"},
    ]


def _generate_landed_changes(rng):
    def generate_image_json(image):
        return rng.choice(
            [wire.image_json(image)] * 10
            + [rng.choice(INVALID_IMAGES), rng.choice(EDGE_CASE_IMAGES)]
        )

    rows, last_image = [], {}
    for index, (topic, partition, offset) in enumerate(_generate_offsets(rng, 500)):
        written_at = at(
            index // 12 * DAY / 4 - (0.000_001 if index // 12 % 3 else 0), HISTORY_START
        )
        kafka_ts = written_at - timedelta(seconds=rng.choice([0, 1, 20.000_9, 100]))
        envelope = _generate_envelope(rng, kafka_ts)
        source, ts_ms = envelope["source"] or {}, envelope["ts_ms"]
        has_valid_ts = (
            ts_ms is not None and -62_135_596_800_000 <= ts_ms <= 253_402_300_799_999
        )
        customer_id = (envelope["after"] or {}).get("id")
        change = {
            "op": envelope["op"],
            "transaction_id": envelope["transaction_id"],
            **{
                f"source_{name}": source.get(name)
                for name in ("db", "schema", "table", "scn", "commit_scn")
            },
            "ts_ms": ts_ms,
            "event_ts": EPOCH + timedelta(milliseconds=ts_ms) if has_valid_ts else None,
            "before_json": rng.choice(
                [last_image.get(customer_id), generate_image_json(envelope["before"])]
            ),
            "after_json": generate_image_json(envelope["after"]),
        }
        last_image[customer_id] = change["after_json"]
        if rows and rng.random() < 0.15:
            resent_row = rng.choice(rows)
            change = {name: resent_row[name] for name in change}
        position = {
            "kafka_topic": topic,
            "kafka_partition": partition,
            "kafka_offset": offset,
        }
        rows.append(
            {
                **position,
                "kafka_timestamp": kafka_ts,
                "iceberg_written_at": written_at,
                **change,
            }
        )
    replayed_rows = [
        {**row, "iceberg_written_at": at(3 * DAY + 7, row["iceberg_written_at"])}
        for row in rows[120:168]
    ]
    conflicting_rows = [
        {
            **row,
            "op": "d",
            "after_json": None,
            "iceberg_written_at": at(12 * DAY, HISTORY_START),
        }
        for row in rows[::40]
    ]
    return rows + replayed_rows + conflicting_rows


def _generate_offset_snapshots(rng, landed_changes):
    offsets_by_batch = {}
    for row in landed_changes:
        topic_offsets = offsets_by_batch.setdefault(
            row["iceberg_written_at"], {}
        ).setdefault(row["kafka_topic"], {})
        partition = str(row["kafka_partition"])
        topic_offsets[partition] = max(
            topic_offsets.get(partition, 0), row["kafka_offset"] + 1
        )
    snapshots = [
        offsets
        for offsets in offsets_by_batch.values()
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    documents = [
        json.dumps(offsets, sort_keys=rng.random() < 0.5, indent=rng.choice([None, 1]))
        for offsets in snapshots
    ]
    rows = []
    for index, document in enumerate(documents + EDGE_CASE_DOCUMENTS):
        total_lag = rng.choice(["0", "4", "4", "-1", "4.0", '"4"', "null"])
        lags = rng.choice(
            [
                document or "{}",
                '{"b":{"10":2,"2":2},"🙂":{"0":0}}',
                '{"🙂":{"1":3},"～":{"1":3,"0":-2}}',
                "{}",
            ]
        )
        report = (
            f'{{"partitions": {lags}, "consumerGroup": 5, "totalLag": {total_lag}}}'
        )
        commit_times = [
            "2025-03-09T02:30:00+00:00",
            "2025-03-09T02:30:00.25-05:30",
            "2025-03-09T02:30:00.000001Z",
        ]
        rows.append(
            {
                "file_name": f"{999_990 + index}-{rng.getrandbits(128):032x}.json",
                "consumer_group": rng.choice(GROUPS),
                "offsets_json": document,
                "commit_result_json": rng.choice(
                    [report] * 8 + [None, " ", report[:-1], '{"totalLag":0}']
                ),
                "committed_at": rng.choice(
                    commit_times * 3
                    + [None, "", "today", "2025", "2025-02-30T00:00:00+00:00"]
                ),
            }
        )
    return rows


def _generate_samples(rng):
    """Generate metric samples around two midnights, one on the day DST starts in some time zones."""
    scrape_times = []
    for midnight in (at(-5 * DAY), MIDNIGHT):
        seconds = -1_200
        while seconds < 900:
            scrape_times.append(at(seconds, midnight))
            seconds += rng.choices(
                [30, 45, 45.000_001, 75, 120, 120.000_001, 600],
                [40, 1, 1, 1, 2, 1, 0.3],
            )[0]
    topic_rows, group_rows = [], []
    for job in ("kafka-exporter", "Kafka-Exporter"):
        for topic, partition in (("main", 0), ("main", 10), ("Main", 0)):
            for group in (None, *GROUPS[:2]) if topic == "main" else (None, GROUPS[0]):
                offset, lag = 2**32, 0
                for sample_ts in scrape_times[:: 1 if job == "kafka-exporter" else 5]:
                    offset = rng.choices(
                        [offset, offset + rng.randrange(50), rng.randrange(9)],
                        [30, 9, 1],
                    )[0]
                    lag = rng.choices(
                        [lag, rng.choice([-1, 0, 2, 3, 10, 11, 11, 40, 40])], [4, 1]
                    )[0]
                    series = {
                        "sample_ts": sample_ts,
                        "scrape_job": job,
                        "topic": topic,
                        "log_partition": partition,
                    }
                    if rng.random() < 0.04:
                        continue
                    if group is None:
                        topic_rows.append(
                            {**series, "end_offset": _maybe_null(rng, offset, 0.05)}
                        )
                    else:
                        metrics = {
                            "committed_offset": _maybe_null(rng, offset, 0.05),
                            "consumer_lag": _maybe_null(rng, lag, 0.05),
                        }
                        group_rows.append(
                            {**series, "consumer_group": group, **metrics}
                        )
    return topic_rows, group_rows


def _generate_outbox(rng):
    rows = [{"envelope_id": -5, "topic": "main"}]
    for index in range(120):
        envelope = _generate_envelope(rng, MIDNIGHT)
        rows.append(
            {
                "envelope_id": index * 5_000,
                "topic": rng.choice([*TOPICS, "new topic"]),
                "record_key": rng.choice([None, None, *CUSTOMERS]),
                "before_image": envelope.pop("before"),
                "after_image": envelope.pop("after"),
                "source_meta": envelope.pop("source"),
                **envelope,
            }
        )
    return rows


def _generate_load_jobs(rng):
    def generate_worker():
        return _maybe_null(
            rng,
            {
                "name": rng.choice([None, "w"]),
                "topic": rng.choice(
                    ["load"] * 12 + ["Load", " load", "é/x"] * 3 + [None, " \t"]
                ),
                "messages_per_second": rng.choice([None, 1, 1, 2, 3, 7] * 4 + [0, -1]),
                "key_prefix": rng.choice([None, "", "\n", " p ", "k-"]),
            },
            0.04,
        )

    def generate_source_config():
        string_fields = {
            name: rng.choice([None, " ", "own "])
            for name in ("db", "table", "transaction_prefix", "scn_prefix")
        }
        return _maybe_null(
            rng,
            {**string_fields, "source_timestamp_ms": rng.choice([None, 0, -1, 5])},
            0.3,
        )

    return [
        {
            "job_id": job_id - 3,
            "submitted_at": at(
                rng.choice([-60, -2, 0, 58, 59])
                + rng.choice([0, 0, 0.5, 0.333_334, 0.999_999])
            ),
            "bootstrap_servers": rng.choice(["broker.test:9092"] * 12 + [None, "\t"]),
            "duration_seconds": rng.choice(
                [1, 1, 2, 2, 3, 5] * 3 + [60, 130, None, 0, -1]
            ),
            "source_config": generate_source_config(),
            "workers": rng.choice(
                [
                    [generate_worker()],
                    [generate_worker()] * 2,
                    [generate_worker(), generate_worker(), generate_worker()],
                ]
                * 5
                + [None, []]
            ),
        }
        for job_id in range(45)
    ]


def _generate_load_runs(rng):
    return [
        {
            "run_id": run_id - 1,
            "started_at": at(rng.choice([-1.000_7, 0, 59.999_999])),
            "topic": rng.choice(["load", "Load", "", "only runs"]),
            "thread_count": rng.choice([1, 2, 3, 3, 4, 0, -1]),
            "rate_per_thread": rng.choice([1, 3, 3, 7, 7, 0, -2]),
            "duration_seconds": rng.choice([1, 2, 2, 5, 9, 0, -1]),
            "target_bytes": rng.choice([None, 0, -(2**31), 900, 20_000]),
            "source_db": rng.choice([None, " ", "TEST"]),
        }
        for run_id in range(18)
    ]


def _generate_send_attempts(rng, runs):
    hot_run_id = next(run["run_id"] for run in runs if run["rate_per_thread"] > 1)
    run_ids = [hot_run_id] * 6 + [run["run_id"] for run in runs[:12]] + [999]
    return [
        {
            "attempt_id": attempt_id,
            "run_id": rng.choice(run_ids) if attempt_id else runs[-1]["run_id"],
            "worker_no": rng.choice([0, 0, 1]),
            "attempted_at": at(
                rng.randrange(-5, 60) / 3 + rng.choice([0, 0.1, 0.100_001])
            ),
            "answered_at": _maybe_null(rng, at(rng.randrange(-5, 90) / 3)),
            "error_text": rng.choice([None] * 6 + ["", "timed out"]),
        }
        for attempt_id in range(300)
    ]
