"""Check which releases a minimal mirror retains, using a handwritten release history."""

from depotlens.plans.history.mirrors import plan_minimal_mirror
from depotlens.sinks.snapshot import read_snapshot
from tests.support import assert_rows_equal, rows_of, write_archive

# Release -> (upload time, provided module versions, requirements).
RELEASES = {
    "App-2": (
        9,
        {"App": "2"},
        [("Lib", "< 3"), ("Lib", "<3"), ("Loose", "9"), ("Unsent", "1")],
    ),
    "Tool-1": (
        9,
        {},
        [("Lib", "== 2.0"), ("Lib", "> 5"), ("Gone", None), ("Gone", "1")],
    ),
    "Lib-3": (8, {"Lib": "3"}, [("Builtin", "0"), (None, "1"), ("App", "any")]),
    "Loose-1": (1, {"Loose": "undef"}, []),
    "Unsent-1": (None, {"Unsent": "1"}, []),
    "Lib-1": (5, {"Lib": "1"}, [("Gone", "0"), ("Deep", "0")]),
    "Lib-2": (5, {"Lib": "2", "Own": "1"}, [("Old", ""), ("Own", "1")]),
    "Old-1": (2, {"Old": "1"}, [("Lib", "== 2"), ("Deep", "!= 2")]),
    "Deep-1": (1, {"Deep": "1"}, [("Old", "1")]),
    "Deep-2": (2, {"Deep": "2"}, []),
    "Undated-1": (None, {"Gone": "1"}, [("Deep", "2")]),
}
INDEXED = list(RELEASES)[:5]


def test_reports_retained_releases_and_reasons(spark, tmp_path):
    folder = write_archive(
        tmp_path / "archive",
        src_auths=[(1, "A", "")],
        src_dists=[(n, name[:-2], name[-1], name, 1) for n, name in enumerate(INDEXED)],
        src_uploads=[
            (n, r[:-2], r[-1], "A", r, RELEASES[r][0]) for n, r in enumerate(RELEASES)
        ],
        src_provides=[
            (f"A/{r}", *provided)
            for r in RELEASES
            for provided in RELEASES[r][1].items()
        ]
        * 2,
        src_meta_dependency=[
            (f"A/{release}", *requirement, phase, None)
            for release, (_, _, requirements) in RELEASES.items()
            for requirement in requirements
            for phase in ("build", None)
        ],
        core_modules=[("Builtin", 5.0)],
    )
    expected = [
        ("A/App-2", True, 0, 0, 0),
        ("A/Tool-1", True, 0, 0, 2),
        ("A/Lib-3", True, 0, 0, 0),
        ("A/Loose-1", True, 0, 0, 0),
        ("A/Unsent-1", True, 0, 0, 0),
        ("A/Lib-1", False, None, 0, 1),
        ("A/Lib-2", True, 1, 3, 0),
        ("A/Old-1", True, 2, 2, 0),
        ("A/Deep-1", True, 3, 1, 0),
        ("A/Deep-2", False, None, 0, 0),
    ]
    assert_rows_equal(plan_minimal_mirror(spark, folder, str(tmp_path)), expected)
    written_rows = rows_of(read_snapshot(spark, tmp_path / "keep")["keep"])
    assert written_rows == sorted((row[0], row[2]) for row in expected if row[1])
