"""Nine synthetic events in four sessions, few enough to compute the expected marts by hand."""

from tests.builders import day, make_event

_AD = ("finder", "cpc", "sale")
_SEARCH = ("atlas", "organic", None)
_MAIL = (None, "email", "back")

EVENTS = [
    make_event(10, "session_start", "a", 1, _AD, session_engaged=0),
    make_event(
        20.000001,
        "page_view",
        "a",
        1,
        _SEARCH,
        session_engaged=1,
        page_location="/shelf",
    ),
    make_event(
        30, "purchase", "a", 1, _SEARCH, session_engaged=1, value=10.25, currency="USD"
    ),
    make_event(
        40, "purchase", "a", 1, _SEARCH, session_engaged=1, value="4.50", currency="EUR"
    ),
    make_event(50, "add_to_cart", "b", 1, ("", None, ""), session_engaged=0, value=99),
    make_event(
        86_390, "page_view", "c", 2, _MAIL, session_engaged=1, page_location="/"
    ),
    make_event(
        86_410,
        "purchase",
        "c",
        2,
        _MAIL,
        session_engaged=1,
        value="abc",
        event_date=day(0),
    ),
    make_event(86_420, "scroll", "c", 2, _MAIL, session_engaged=1, event_params=None),
    make_event(
        90_000, "page_view", "d", 3, ("finder", "CPC", "sale"), page_location=None
    ),
]


def events_with_overrides(**overrides: dict) -> list[dict]:
    """Return ``EVENTS`` with per-row column overrides, e.g. ``row3={"event_name": None}``."""
    return [
        row | overrides.get(f"row{row_number}", {})
        for row_number, row in enumerate(EVENTS, 1)
    ]
