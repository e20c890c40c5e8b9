"""Tests for pattern- and assignment-based secret detection. All credentials here are fake."""

import pytest

from lakeflume.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000000000"


def extract_secrets(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 PassWord : 'abc.12' x", [("assign", "PassWord : 'abc.12")]),
        ("token=short apikey=longer", [("assign", "apikey=longer")]),
        ("secret=token=abcdef", [("assign", "secret=token=abcdef")]),
        (f'"api_key": "{HEX}"', [("assign", f'api_key": "{HEX}'), ("hex", HEX)]),
        (
            f"{FAKE_ACCESS_KEY[:-1]} {FAKE_ACCESS_KEY}z {HEX[1:]}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ("to\N{KELVIN SIGN}en=abcdef", []),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert extract_secrets(text) == expected


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('const dbPass: string = "Zq!x81#kf";', ["Zq!x81#kf"]),
        (
            "database:\n  signing-key: Zq!x81#kf\n  host: db.internal.test",
            ["Zq!x81#kf"],
        ),
        ('{"user": "kim", "clientCredential": "Zq\\"x81kf"}', ['Zq\\"x81kf']),
        ("config['AUTH'] => 'Zq!x81#kf'", ["Zq!x81#kf"]),
        ('link = "server=db;pwd=Zq!x81#kf;ssl=1"', ["Zq!x81#kf"]),
        (
            'a = "Zq!x"\nb := a + "81#kf"\nc = "unused"\npassphrase = b',
            ["Zq!x", "81#kf"],
        ),
        ('export HALF=Zq9x81\nexport PRIVATE_KEY="${HALF}kf"', ["Zq9x81", "kf"]),
        ('a = "Zq!x81#kf"\na = load()\npassphrase = a', []),
        ('passphrase = os.environ["PHRASE"]\nauth = read_login()', []),
        (
            'passphrase_file = "/etc/app/phrase"\npublic_key = "Zq!x81#kfZq!x81#kf09aa"',
            [],
        ),
        (
            'pwd = "<enter yours>"\npwd = "xxxxxxxx"\npwd = "${UNSET}"\npwd == "Zq!x81#kf"',
            [],
        ),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, literals):
    assert extract_secrets(text) == [("literal", literal) for literal in literals]


SECRET_FORMAT_CASES = {
    "<server><login>builder1</login><passphrase>Zq!x81#kf</passphrase></server>": [
        "Zq!x81#kf"
    ],
    "<name>store.secret.key</name>\n  <value>Zq!x81#kf</value>": ["Zq!x81#kf"],
    '<add key="DbPwd" value="Zq!x81#kf"/><add key="Theme" value="Zq!x81#aa"/>': [
        "Zq!x81#kf"
    ],
    "- name: DB_PASS\n  value: Zq!x81#kf\n- name: DB_HOST\n  value: db.host.test": [
        "Zq!x81#kf"
    ],
    '{"Name": "AUTH", "Value": "Zq!x81#kf"}': ["Zq!x81#kf"],
    '#define HALF "Zq!x81#kf"\n#define WIFI_PASS HALF': ["Zq!x81#kf"],
    "FROM base\nENV DB_PASS Zq!x81#kf": ["Zq!x81#kf"],
    'source.setPassphrase("Zq!x81#kf"); source.setPassphrase(typedByUser)': [
        "Zq!x81#kf"
    ],
    'signing_key = """Zq!x81\n"#kf09"""': ['Zq!x81\n"#kf09'],
    "<passphrase>${UNSET}</passphrase> the ENV secret remains unknown": [],
}
ADVERSARIAL_FRAGMENTS = [
    "a = a + a\npwd = a\n",
    "a=",
    "a:'",
    "-",
    "a=b(",
    "a: b ",
    "<a>",
    "name:a ",
    "setA",
]


def test_detects_assignments_in_markup_directives_and_calls(spark):
    scanned_rows = scan_secrets(
        documents(spark, enumerate(SECRET_FORMAT_CASES))
    ).collect()
    assert {
        row.text: [row.text[start:end] for _, start, end in row.secrets]
        for row in scanned_rows
    } == SECRET_FORMAT_CASES


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark):
    long_text = generate_text(1, 100_000)
    expected_by_text = {
        None: None,
        "": "",
        "no sign": "no sign",
        "a sign: but no secret": "a sign: but no secret",
        HEX: "<redacted>",
        f"é😀 api_key='{HEX}' {FAKE_ACCESS_KEY}.": "é😀 api_key='<redacted>' <redacted>.",
        'password = "Zq9x81#kf"': 'password = "<redacted>"',
        'a = "Zq!x"\npwd = a + "81#kf"': 'a = "<redacted>"\npwd = a + "<redacted>"',
        f"{long_text} {FAKE_ACCESS_KEY}": f"{long_text} <redacted>",
    }
    rows = [(None, text) for text in expected_by_text] * 2
    redacted_df = redact_secrets(
        add_conflicting_columns(documents(spark, rows)).coalesce(1)
    )
    assert_same_rows(
        redacted_df,
        [(None, expected_by_text[text], *CONFLICTING_COLUMNS) for _, text in rows],
    )
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert redact_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    assert len(find_secrets('a = "Zq!x81#kf"\n' + unit * 20_000)) <= 1


def test_detects_secrets_in_every_batch_slice(spark):
    docs = documents(
        spark, [(n, f"{generate_text(n, 20_000)} {HEX}") for n in range(12)]
    ).coalesce(1)
    assert [len(row.secrets) for row in scan_secrets(docs).collect()] == [1] * 12


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, HEX),
        (None, HEX),
        (3, f"{long_text} {FAKE_ACCESS_KEY}"),
        (4, long_text),
    ]
    trailing_span = ("access", len(long_text) + 1, len(long_text) + 21)
    expected_spans = [[], [], [("hex", 0, 24)], [("hex", 0, 24)], [trailing_span], []]
    scanned_rows = scan_secrets(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(*row[:-1], list(map(tuple, row.secrets))) for row in scanned_rows],
        [
            (*row, *CONFLICTING_COLUMNS, spans)
            for row, spans in zip(rows, expected_spans)
        ],
    )
    assert scan_secrets(documents(spark, [])).collect() == []
