"""Synthetic documents covering every edge case for which the operators have defined behaviour."""

LONG_TEXT = " ".join(f"Word{i % 5003}x{i % 7}." for i in range(40_000))
DUPLICATE_TEXT = (
    "This row is there twice.\nWrite to ann@example.org, password=made-up-secret"
)

# Columns: doc_id, text, source
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, LONG_TEXT, "b"),
    (5, DUPLICATE_TEXT, "b"),
    (5, DUPLICATE_TEXT, "b"),
    (6, "One id", "a"),
    (6, "and two different texts", None),
    (None, "A text without an id\nThis row is there twice.", "a"),
    (-7, "\ufeffÜber 😀 東京。\xa0\x00 İ", "é"),
    (2**62 + 1, "x" * 50_000, "b"),
]

CONFLICTING_COLUMN_NAMES = """
    added bucket component_id copies count digest draw features fingerprint first found key label
    length line place rank redundant row row_id score shard size spans start target term turn
""".split()
