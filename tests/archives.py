"""Hand-written test archives. All names, tickets and malformed texts are synthetic."""

from datetime import date

# Six distributions that pass validation: Lib and Base form a cycle, App depends on Leaf only
# through a bundle, and Orphan has no known author.
SMALL_ARCHIVE = {
    "src_auths": [(1, "ANN", "Ann Lee"), (2, "BOB", "Bob Roy"), (3, "CY", "Cy Doe")],
    "src_dists": [
        (1, "App", "1.0", "App-1.0.tgz", 1),
        (2, "Lib", "2.0", "Lib-2.0.tgz", 1),
        (3, "Base", None, "Base.tgz", 2),
        (4, "Task-All", "0.1", "Task-All-0.1.tgz", 2),
        (5, "Leaf", "1.10", "Leaf-1.10.tgz", 2),
        (6, "Orphan", "1.0", "Orphan-1.0.tgz", 99),
    ],
    "src_mods": [
        ("App", "1.0", 1),
        ("Lib", "2.0", 2),
        ("Lib::Util", None, 2),
        ("Base", None, 3),
        ("Task::All", "0.1", 4),
        ("Leaf", "1.10", 5),
        ("Orphan", "1.0", 6),
        ("Lost", "1", 77),
    ],
    "src_uploads": [
        (1, "App-x", "1.0", "ANN", "App-1.0.tgz", 0),
        (2, "App", "1.0", "ANN", "App-1.0.tgz", 86400),
        (3, "Lib", "1.9", "ANN", "Lib-2.0.tgz", 259199),
    ],
    "src_testers": [
        ("App", "1.0", 10, 1, 2, 3),
        ("Lib", "1.9", 5, 0, 0, 0),
        ("Base", None, 7, 0, 0, 0),
    ],
    "src_tickets": [
        (
            1,
            "App",
            "a",
            "open",
            None,
            "2010-01-24 23:30:00",
            "2010-01-24 23:30:00-02:00",
        ),
        (2, "App", "b", "resolved", "low", "2010-01-01", "2010-01-02"),
        (3, "Lib", "c", None, "low", "2010-01-01", "2010-01-02"),
        (4, "Lib", "d", "Resolved", "", "2010-01-01", "2010-01-02"),
        (5, "Orphan", "e", "open", "low", "2010-01-01", "2010-01-02"),
        (6, "Lib", "f", "rejected", "low", "junk", "junk"),
    ],
    "src_meta_dependency": [
        ("ANN/App-1.0.tgz", "Lib", ">= 1.2, < 2.0", "runtime", 5.006),
        ("ANN/App-1.0.tgz", "Lib::Util", "V1.5", "runtime", 5.008),
        ("ANN/App-1.0.tgz", "Task::All", None, "build", None),
        ("ANN/App-1.0.tgz", "Missing", "< 3", "runtime", None),
        ("ANN/App-0.9.tgz", "Leaf", "1", "runtime", None),
        ("ANN/Lib-2.0.tgz", "Base", "v", "runtime", 5.01),
        ("ANN/Lib-2.0.tgz", "Lib::Util", "0.10", "build", None),
        ("BOB/Base.tgz", "Lib", "", "build", None),
        ("BOB/Task-All-0.1.tgz", "Leaf", "1.10", "runtime", None),
        ("BOB/Leaf-1.10.tgz", "Orphan", "1", "runtime", None),
    ],
    "src_meta_distribution": [
        (1, "ANN/App-1.0.tgz", 1, "bsd"),
        (2, "ANN/App-0.9.tgz", 1, "gpl"),
        (3, "ANN/Lib-2.0.tgz", 1, "mit"),
        (4, "ANN/Lib-2.0.tgz", 1, None),
    ],
    "src_ratings": [
        (1, "App", "4.5", 2),
        (2, "App", "4.0", 3),
        (3, "Nobody", "1.0", 1),
    ],
}

NULL_TEST_COUNTS = (None, None, None, None)

# Expected warehouse for SMALL_ARCHIVE, computed by hand, with each table in its stored order.
SMALL_WAREHOUSE = {
    "author": [("ANN", "Ann Lee"), ("BOB", "Bob Roy"), ("CY", "Cy Doe")],
    "distribution": [
        ("App", "1.0", "ANN", 1, "bsd", "ANN/App-1.0.tgz", date(1970, 1, 2))
        + (10, 1, 3, 2, "4.0", 3, 3, 0),
        (
            "Base",
            None,
            "BOB",
            0,
            None,
            "BOB/Base.tgz",
            None,
            *NULL_TEST_COUNTS,
            None,
            0,
            2,
            2,
        ),
        (
            "Leaf",
            "1.10",
            "BOB",
            0,
            None,
            "BOB/Leaf-1.10.tgz",
            None,
            *NULL_TEST_COUNTS,
            None,
            0,
            1,
            2,
        ),
        ("Lib", "2.0", "ANN", 1, None, "ANN/Lib-2.0.tgz", date(1970, 1, 3))
        + (*NULL_TEST_COUNTS, None, 0, 2, 2),
        (
            "Task-All",
            "0.1",
            "BOB",
            0,
            None,
            "BOB/Task-All-0.1.tgz",
            None,
            *NULL_TEST_COUNTS,
            None,
            0,
            0,
            1,
        ),
    ],
    "module": [
        ("App", "1.0", "App"),
        ("Base", None, "Base"),
        ("Leaf", "1.10", "Leaf"),
        ("Lib", "2.0", "Lib"),
        ("Lib::Util", None, "Lib"),
        ("Orphan", "1.0", "Orphan"),
        ("Task::All", "0.1", "Task-All"),
    ],
    "requires": [
        ("App", "Task::All", "0", "build"),
        ("App", "Lib", "1.22.0", "runtime"),
        ("App", "Lib::Util", "1.5", "runtime"),
        ("App", "Missing", "< 3", "runtime"),
        ("Base", "Lib", "0", "build"),
        ("Leaf", "Orphan", "1", "runtime"),
        ("Lib", "Lib::Util", "0.10", "build"),
        ("Lib", "Base", "0", "runtime"),
        ("Task-All", "Leaf", "1.10", "runtime"),
    ],
    "dependency": [
        ("App", "Lib", "runtime", 5.008),
        ("App", "Task-All", "build", None),
        ("Base", "Lib", "build", 0.0),
        ("Leaf", "Orphan", "runtime", None),
        ("Lib", "Base", "runtime", 0.0),
        ("Lib", "Lib", "build", None),
        ("Task-All", "Leaf", "runtime", None),
    ],
    "ticket": [
        (1, "App", "a", "open", "normal", date(2010, 1, 24), date(2010, 1, 25)),
        (4, "Lib", "d", "Resolved", "", date(2010, 1, 1), date(2010, 1, 2)),
    ],
}

# Timestamp strings mapped to their expected Unix seconds, or None if invalid.
TIMESTAMP_CASES = {
    "1970-01-02": 86400,
    "1970-01-01 00:01": 60,
    "1970-01-01T00:00:59.999999999999Z": 59,
    "1970-01-01 00:30+01:00": -1800,
    "1970-01-01 23:59:59-00:30": 88199,
    "2024-02-29T12:00:00+23:59": 1709121660,
    "1500-03-01": -14826672000,
    "2023-02-29": None,
    "2020-13-01": None,
    "0000-00-00 00:00:00": None,
    "2020-01-01 24:00:00": None,
    "2020-01-01 23:59:60": None,
    "2020-01-01 10:00.5": None,
    "2020-01-01 10:00:00+0100": None,
    "2020-01-01 xx:yy:zz+ab:cd": None,
    "2020-01-01Z": None,
    "2020-01-01\n": None,
    " 2020-01-01": None,
    "2020-1-1": None,
    "٢٠٢٠-01-01": None,
    "2016": None,
    "not set at all, sorry": None,
    "": None,
    None: None,
}

# Lines of a ratings download mapped to their expected parsed fields, or None if malformed.
RATINGS_LINES = {
    '"Odd-A","4.50","007"': ("Odd-A", "4.50", 7),
    "Odd-B,,": ("Odd-B", None, None),
    '"","",""': (None, None, None),
    " Odd-A , 3\\ ,1": (" Odd-A ", " 3\\ ", 1),
    '"a, ""b""","""",999999999999999999': ('a, "b"', '"', 999999999999999999),
    '"two\nlines",#,2': ("two\nlines", "#", 2),
    f'"{"x" * 50_000}",1,1': ("x" * 50_000, "1", 1),
    "Odd-A,1,9999999999999999999": None,
    "Odd-A,1, 2": None,
    "Odd-A,1,-2": None,
    "Odd-A,1,2\n": None,
    'Odd"A,1,2': None,
    '"Odd-A"x,1,2': None,
    '"Odd-A,1,2': None,
    "Odd-A,1": None,
    "Odd-A,1,2,3": None,
    " ": None,
}

# Input format and text, then the expected meta flag, licence and (module, version, phase) rows.
DOCUMENTS = [
    (
        "json",
        '{"license": "a", "license": "", "requires": {"A": 1.10, "B": 0, "C": null, "D": [1],'
        ' "E": "[1]", "F": true, "G": 1e3, "A": "1.20"}, "build_requires": ["A"]}',
        1,
        "",
        [
            (module, version, "runtime")
            for module, version in zip(
                "ABCDEFG", ["1.20", "0", None, None, "[1]", "true", "1e3"]
            )
        ],
    ),
    (
        "yaml",
        "license: ~\nx: &shared {A: 1.10, B: ~, C: '~', D: , E: {F: 1}}\nbuild_requires: *shared\n",
        1,
        None,
        [(m, v, "build") for m, v in zip("ABCDE", ["1.10", None, "~", "", None])],
    ),
    (
        "yaml",
        "license: 'MIT'\nconfigure_requires:\n  Odd::B: 1\n  Odd::B: 02\nx:\n  requires: {Z: 1}\n",
        1,
        "MIT",
        [("Odd::B", "02", "configure")],
    ),
    (
        "json",
        '{"license": ["mit"], "x": {"license": "gpl"}, "requires": null}',
        1,
        None,
        [],
    ),
    ("json", '{"license": "\\ud800"}', 1, "?", []),
    ("json", " {} ", 1, None, []),
    ("yaml", "deep: " + "[" * 2000 + "]" * 2000, 1, None, []),
    ("json", '{"license": "mit"} trailing', 0, None, []),
    ("json", "{'license': 'mit'}", 0, None, []),
    ("json", '{"license": NaN}', 0, None, []),
    ("json", '[{"license": "mit"}]', 0, None, []),
    ("json", "[" * 200_000, 0, None, []),
    ("yaml", "a: 1\n---\nb: 2\n", 0, None, []),
    ("yaml", "license: *nowhere\n", 0, None, []),
    ("yaml", "license: 'never closed\n", 0, None, []),
    ("yaml", "license: \x00\n", 0, None, []),
    ("yaml", "just words", 0, None, []),
    ("yaml", "", 0, None, []),
    ("yaml", None, 0, None, []),
    ("JSON", "{}", 0, None, []),
]

_LISTING_LINES = [
    ("authors", " \tODD\t First  Name \t"),
    ("authors", "ODD  Second\tName "),
    ("authors", "odd Lower Case"),
    ("authors", "LONELY  "),
    ("authors", "IDLE-9 Owns Nothing"),
    ("packages", "Odd::A 1.10 ODD/Odd-A-1.10.tgz"),
    ("packages", "Odd::A::Old undef ODD/Odd-A-1.9.tar.bz2"),
    ("packages", "Odd::A::Dotted 1 ODD/Odd-A-v9.0.0.zip"),
    ("packages", "\tOdd::B  undef\tODD/Odd-3D-v2-0.1.tar.gz.zip "),
    ("packages", "Odd::C 1 ODD/Odd-C.tgz"),
    ("packages", "Odd::D 1 ODD/Odd-D-1.tgz"),
    ("packages", "Odd::D 2 NOBODY/Odd-D-2.tgz"),
    ("packages", "Odd::E 1 O/OD/Odd-E-1.tgz"),
    ("packages", "Odd::E 1 ODD/"),
    ("packages", "Odd::E 1"),
    *(("ratings", line) for line in RATINGS_LINES),
]


def _with_unused_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend to each row an id that does not collide with any sample archive."""
    return [(10**12 + index, *row) for index, row in enumerate(rows)]


# Edge cases to add to a sample archive: nulls, duplicates, ties, extreme values and Unicode.
EDGE_CASE_ROWS = {
    "src_auths": [(-1, "ODD", None), (-2, "odd", 'Line\nbreak "and" \\ \U0001f600')],
    "src_dists": [
        (-1, "Odd-A", "1.10", "a.tgz", -1),
        (-2, "Odd-B", None, "b.tgz", -1),
        (-3, "Odd-～", "1", "c.tgz", -2),
        (-4, "Odd-\U0001f600", "1", "d.tgz", -2),
        (-5, "TasK-Kelvin", "1", "e.tgz", -1),
        (-6, "tASK-Kelvin", "1", "f.tgz", -1),
        (-7, "odd-a", "1", "a.tgz", -1),
        (-8, "Odd-AA", "1", "g.tgz", -99),
        (-9, "Odd", "A 1", "h.tgz", -1),
        (-10, "", "1", "i.tgz", -1),
        (-11, "É", "1", "j.tgz", -1),
        (2**63 - 1, "é", "1", "k.tgz", -1),
    ],
    "src_mods": [
        ("Odd::A", "1.10", -1),
        ("Odd::B", "v1.2.3", -2),
        ("Odd::C", "1.000000000000000001", -3),
        ("Odd::D", "1.2.10", -4),
        ("Odd::E", None, -5),
        ("Odd::F", "0", -6),
        ("Odd::G", "1", -8),
        ("Odd::K", "1", 2**63 - 1),
    ],
    "src_meta_dependency": [
        ("ODD/a.tgz", "Odd::C", "1.000000000000000002", "runtime", None),
        ("ODD/a.tgz", "Odd::D", "1.2.9", "runtime", 5.0),
        ("ODD/a.tgz", "Odd::D", "v1.2.10.0.1", "runtime", None),
        ("ODD/a.tgz", "Odd::F", "1\n", None, None),
        ("ODD/a.tgz", "Odd::F", "00.1", None, None),
        ("ODD/a.tgz", None, None, None, None),
        ("ODD/a.tgz", None, None, None, None),
        ("odd/c.tgz", "Odd::B", "1.2.3.0", "Runtime", None),
        ("odd/d.tgz", "Odd::B", ">x", "build", 5.1),
        ("odd/d.tgz", "Odd::B", ">x", "build", 5.1),
        ("odd/d.tgz", "Odd::B", ">x", "build", 5.1),
        ("ODD/b.tgz", "Odd::A", "1.9", "runtime", None),
        ("ODD/b.tgz", "Odd::A", "1.1", "build", None),
        ("ODD/b.tgz", "Odd::B", "1.3", "runtime", None),
        ("ODD/b.tgz", "Odd::E", "٣", "runtime", None),
        ("ODD/e.tgz", "Odd::G", "v٣", "runtime", None),
        ("ODD/e.tgz", "odd::a", "0", "runtime", None),
        ("ODD/f.tgz", "Odd::K", "0", "runtime", None),
        ("ODD/k.tgz", "", "0", "", None),
        ("/no-author", "Odd::A", "0", "runtime", None),
        ("", "Odd::A", "0", "runtime", None),
        (None, "Odd::A", "0", "runtime", None),
    ],
    "src_uploads": _with_unused_ids(
        [
            ("Odd-A", "1.10", "ODD", "a.tgz", -1),
            ("Odd-A", None, "ODD", "a.tgz", -1),
            ("Odd-A", "1.10", "ODD", "a.tgz", None),
            (None, "1.10", "ODD", "a.tgz", -90000),
            ("Odd-A", "1.11", "ODD", "b.tgz", 3598),
            ("Odd-A", "1.12", "odd", "c.tgz", 3598),
            ("Odd-A", "1.13", "ODD", "e.tgz", 7198),
            ("Odd-\U0001f600", "1", "odd", "d.tgz", 1733011200),
            ("Odd-BB", "1", "odd", "d.tgz", 5),
            ("Odd-B", "1", None, "x.tgz", 1733011199),
            (None, None, None, None, None),
        ]
    ),
    "src_testers": [
        ("Odd-A", "1.10", 9, None, 0, 0),
        ("Odd-A", "1.10", None, 1, None, None),
        ("Odd-A", "1.11", 7, 3, 0, 0),
        ("Odd-A", "1.12", 0, 10, 0, 0),
        ("Odd-～", "1", 0, 2, 0, 0),
        ("Odd-\U0001f600", "1", 0, 5, 0, 0),
        ("Odd A", "1", 1, 1, 1, 1),
        ("Odd-B", None, 1, 1, 1, 1),
        (None, None, None, None, None, None),
    ],
    "src_tickets": _with_unused_ids(
        [
            *(
                ("Odd-A", "One, two; THREE four", "", None, text, text)
                for text in TIMESTAMP_CASES
            ),
            (
                "Odd-A",
                "five four three two one one",
                "rejected ",
                "",
                "1970-01-01 00:59:58",
                None,
            ),
            ("Odd-A", "K é", "resolved", "Critical", "2024-01-02", "2024-01-01"),
            ("Odd-A", "k", None, "critical", "2024-01-01", "2024-01-01"),
            ("Odd-B", None, "open", "critical", "2024-01-01", "2023-12-31 23:59:59"),
            (None, "one two three four", "resolved", None, "2024-01-01", "2024-01-01"),
            (None, None, None, None, None, None),
        ]
    ),
    "src_meta_distribution": _with_unused_ids(
        [
            ("ODD/a.tgz", 1, "mit"),
            ("ODD/a.tgz", None, None),
            ("odd/c.tgz", 1, ""),
            (None, 1, "mit"),
        ]
    ),
    "src_ratings": _with_unused_ids(
        [
            ("Odd-B", "4.0", 1),
            ("odd-a", "5", 1),
            ("odd-a", None, None),
            (None, "1.0", 1),
        ]
    ),
    "download_lines": _with_unused_ids(_LISTING_LINES),
    "meta_documents": [
        (f"ODD/{name}.tgz", doc_format, text)
        for name, (doc_format, text, *_) in zip("abefghijklmnopqrstuvwxyz", DOCUMENTS)
    ],
}
