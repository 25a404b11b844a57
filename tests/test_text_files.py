"""Tests for loading CSV and JSON Lines files. All input lines, including the malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from tests.builders import collect_sorted
from wavegrade import schemas
from wavegrade.errors import InvalidSamplesError
from wavegrade.plans.intake import load_files
from wavegrade.sources.text_files import CSV_HEADER

RAW_FIELDS = dict(
    zip(
        schemas.SAMPLES_SCHEMA.names,
        ["2025-03-10 15:05:23.001", "dev", "ch", 1, 12, 3.3, 2048, 1.65, "normal"],
    )
)
TYPED_FIELDS = RAW_FIELDS | {"event_time": datetime(2025, 3, 10, 15, 5, 23, 1000)}

INVALID_TIMESTAMPS = [
    "2025-02-30 15:05:23.001",
    "2025-03-10 24:00:00.000",
    "2025-03-10 15:05:60.000",
    "2025-03-10T15:05:23.001",
    "2025-03-10 15:05:23",
    "2025-03-10 15:05:23.0011",
    "2025-03-10 15:05:23.001Z",
    "10.03.2025 08:15",
    "0000-01-01 00:00:00.000",
]


def _make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in (RAW_FIELDS | overrides).values())


def _make_json_line(**raw_overrides) -> str:
    json_fields = {
        name: json.dumps(value) for name, value in RAW_FIELDS.items()
    } | raw_overrides
    return (
        "{"
        + ",".join(
            f'"{name}":{text}' for name, text in json_fields.items() if text is not None
        )
        + "}"
    )


def _make_typed_row(**overrides) -> tuple:
    return tuple((TYPED_FIELDS | overrides).values())


def _assert_load(
    store,
    input_dir,
    file_name: str,
    valid_lines: dict[str, tuple],
    invalid_lines: list[str],
    skipped: list[str],
) -> None:
    input_dir.mkdir()
    lines = [*skipped, *invalid_lines, *valid_lines, *skipped, next(iter(valid_lines))]
    (input_dir / file_name).write_text("\n".join(lines), encoding="utf-8")
    (input_dir / "notes.txt").write_text("not a sample file")
    result = load_files(store, str(input_dir), file_name.rpartition(".")[2])
    expected = sorted([*valid_lines.values(), next(iter(valid_lines.values()))])
    assert collect_sorted(store.refused_lines.read()) == sorted(
        (file_name, line) for line in invalid_lines
    )
    assert collect_sorted(store.samples.read()) == expected
    assert collect_sorted(result.accepted) == [(file_name, *row) for row in expected]
    assert result.counts == (len(expected), len(invalid_lines))


def test_csv_load_accepts_valid_and_rejects_invalid_lines(store, tmp_path):
    valid_lines = {
        _make_csv_line(): _make_typed_row(),
        _make_csv_line(device_id=' "Mätare" ', signal_mode="#\\ "): _make_typed_row(
            device_id=' "Mätare" ', signal_mode="#\\ "
        ),
        _make_csv_line(voltage="-1.5E-2", reference_voltage="+5."): _make_typed_row(
            voltage=-0.015, reference_voltage=5.0
        ),
        _make_csv_line(voltage=".5", sample_index="0" * 30 + "7"): _make_typed_row(
            voltage=0.5, sample_index=7
        ),
        _make_csv_line(
            sample_index=2**63 - 1, adc_resolution=255, adc_value=65535
        ): _make_typed_row(
            sample_index=2**63 - 1, adc_resolution=255, adc_value=65535
        ),
        _make_csv_line(event_time="1970-01-01 00:00:00.000"): _make_typed_row(
            event_time=datetime(1970, 1, 1)
        ),
        _make_csv_line(event_time="2025-03-09 02:30:00.000"): _make_typed_row(
            event_time=datetime(2025, 3, 9, 2, 30)
        ),
    }
    invalid_lines = [
        _make_csv_line() + ",spare",
        _make_csv_line() + ",",
        _make_csv_line()[:40],
        " ",
        "#overrun " * 5000,
        CSV_HEADER + " ",
        '"' + _make_csv_line(),
    ]
    invalid_lines += [_make_csv_line(**{name: ""}) for name in RAW_FIELDS] + [
        _make_csv_line(event_time=timestamp) for timestamp in INVALID_TIMESTAMPS
    ]
    invalid_lines += [
        _make_csv_line(voltage=text)
        for text in (
            "NaN",
            "Infinity",
            "1e999",
            "n/a",
            "1,62",
            "1.6d",
            "0x1p3",
            ".",
            "1e",
        )
    ]
    invalid_lines += [
        _make_csv_line(voltage=" 1.6"),
        _make_csv_line(voltage="1.6\N{LINE SEPARATOR}"),
    ]
    invalid_lines += [
        _make_csv_line(sample_index=text)
        for text in (-1, "+1", "1.0", "1e2", 2**63, "١")
    ]
    invalid_lines += [
        _make_csv_line(adc_resolution=256),
        _make_csv_line(adc_value=65536),
        _make_csv_line(adc_value=2**40),
    ]
    _assert_load(
        store,
        tmp_path / "drop",
        "gate way+1 ä%20.csv",
        valid_lines,
        invalid_lines,
        skipped=[CSV_HEADER, ""],
    )


def test_jsonl_load_accepts_valid_and_rejects_invalid_lines(store, tmp_path):
    valid_lines = {
        _make_json_line(): _make_typed_row(),
        " " + json.dumps(dict(reversed(RAW_FIELDS.items()))) + " ": _make_typed_row(),
        _make_json_line(
            firmware='{"build":[7,null],"voltage":"x"}', Voltage="null"
        ): _make_typed_row(),
        _make_json_line(
            device_id='""', signal_mode='"\\u00e4\\"\\n, "'
        ): _make_typed_row(device_id="", signal_mode='ä"\n, '),
        _make_json_line(voltage="-15e-3", reference_voltage="5"): _make_typed_row(
            voltage=-0.015, reference_voltage=5.0
        ),
        _make_json_line(
            voltage="0.12345678901234567890123", reference_voltage="1" + "0" * 40
        ): _make_typed_row(voltage=0.12345678901234567890123, reference_voltage=1e40),
        _make_json_line(
            sample_index=str(2**63 - 1), adc_value="65535"
        ): _make_typed_row(sample_index=2**63 - 1, adc_value=65535),
    }
    invalid_lines = [
        _make_json_line()[:-1],
        _make_json_line() + " x",
        _make_json_line() + _make_json_line(),
        _make_json_line() + "," + _make_json_line(),
        _make_json_line() + "]",
        f"[{_make_json_line()}]",
    ]
    invalid_lines += [
        _make_json_line().replace('"', "'"),
        json.dumps(_make_json_line()),
        "null",
        "7",
        "{}",
        " ",
        "[" * 5000,
        _make_csv_line(),
    ]
    invalid_lines += [
        _make_json_line(**{name: text})
        for name in RAW_FIELDS
        for text in ("null", None, "[]")
    ]
    invalid_lines += [
        _make_json_line(event_time=json.dumps(timestamp))
        for timestamp in INVALID_TIMESTAMPS
    ] + [_make_json_line(event_time="1741619123")]
    invalid_lines += [
        _make_json_line(voltage=text)
        for text in ('"1.65"', "NaN", "1e999", "true", "+1.6", ".5")
    ]
    invalid_lines += [
        _make_json_line(sample_index=text)
        for text in ('"1"', "-1", "1.0", "1e2", "01", str(2**63), "true")
    ]
    invalid_lines += [
        _make_json_line(device_id="7"),
        _make_json_line(signal_mode="false"),
        _make_json_line(adc_resolution="256"),
        _make_json_line(adc_value=str(2**40)),
    ]
    _assert_load(
        store,
        tmp_path / "drop",
        "gateway.jsonl",
        valid_lines,
        invalid_lines,
        skipped=[""],
    )


def test_strict_load_writes_nothing_on_invalid_line(store, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "windows.csv").write_bytes(
        f"{CSV_HEADER}\r\n{_make_csv_line()}\r\n{_make_csv_line(adc_value=-3)}\r\n".encode()
    )
    with pytest.raises(InvalidSamplesError, match=r"stored: adc_value \(1 null"):
        load_files(store, str(tmp_path / "drop"), "csv", strict=True)
    assert store.samples.read().isEmpty() and store.refused_lines.read().isEmpty()
