"""Synthetic source rows covering the edge cases of every rule. Many are deliberately malformed."""

from datetime import date, timedelta

from tests.builders import erasure_requests, game, make_hit, make_game_detail, report

MAX_BIGINT = 2**63 - 1

_HITS = [
    make_hit(None, "2023-04-09 10:00"),
    make_hit(1, None),
    make_hit(None, None, host=None, url=None),
    *[make_hit(MAX_BIGINT, "2023-01-19 23:59:59.999999")] * 3,
    make_hit(MAX_BIGINT - 1, "2023-01-20 00:00"),
    make_hit(-5, "2023-01-01 12:00"),
    make_hit(0, "2023-01-31 23:59:59.999999", received="2023-02-01 00:00"),
    make_hit(2, "2023-01-10", received="2023-01-09"),
    make_hit(2, "2023-01-10 08:00", received="2023-01-30"),
    make_hit(2, "2023-01-04", received="2023-03-01"),
    make_hit(3, "2023-02-01", host="SHOP.Example", url="/A", referrer=""),
    make_hit(
        3,
        "2023-02-01",
        host="shop.example",
        url="/A",
        referrer="",
        received="2023-02-20",
    ),
    make_hit(3, "2023-02-01", host="İß.ÉXAMPLE ", url="/a", referrer=" "),
    make_hit(3, "2023-02-01", host=None, url=None),
    make_hit(3, "2023-02-01", host="", url=""),
    # Two months with no events, and a final month with only two days of data.
    make_hit(4, "2022-09-30"),
    make_hit(4, "2023-03-02"),
    # Gaps of exactly 1, 7, 8, 32 and 33 days.
    *(
        make_hit(5, date(2022, 12, 2) + timedelta(days))
        for days in (0, 1, 8, 16, 48, 81)
    ),
]

_RAW_USER_IDS = [
    None,
    "",
    "  ",
    "2",
    " 002 ",
    "-0",
    "-5",
    "+5",
    "1.0",
    "1e3",
    "５",
    "5\n",
    "\t5",
    "5 5",
    "-",
    "9" * 38,
    "9" * 39,
    "0" * 39,
    str(MAX_BIGINT),
    str(MAX_BIGINT + 1),
]
_RAW_EVENT_TIMES = [
    None,
    "",
    "2023-01-10",
    " 2023-01-10T01:02:03.4 ",
    "2023-01-10 01:02:03.1234567",
    "2023-01-10 01:02",
    "2023-01-10 24:00:00",
    "2023-01-10 23:60:00",
    "2023-01-10 23:59:60",
    "2023-02-29",
    "2024-02-29",
    "1900-02-29",
    "1582-10-10",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31 23:59:59.999999",
    "2023-01-10 01:02:03Z",
    "2023-01-10\n",
    "2023-1-10",
    "2023-01-10t01:02:03",
    "2023-01-10 01:02:03.",
    "2023-13-01",
    "２０２３-01-10",
]
_TEXT_FIELDS = (
    [(text, "2023-01-10") for text in _RAW_USER_IDS]
    + [("x", None)]
    + [("7", t) for t in _RAW_EVENT_TIMES]
)

_GAMES = [
    game(1, "2020-02-29"),
    game(1, "2020-02-29"),
    game(1, "2020-03-05", home=30),
    # Three games for one team on the same date, one of them assigned to a different season.
    game(2, "2020-03-01"),
    game(3, "2020-03-01"),
    game(4, "2020-03-01", season=2019),
    game(5, "2020-03-02", home=None),
    game(5, "2020-03-02", home=20, visitor=10),
    game(6, "2020-03-03", home=None, visitor=None),
    game(7, "2020-03-04", home=10, visitor=10),
    game(8, "2020-03-06"),
]

_MINUTES_PLAYED_VALUES = [
    "12",
    "12:",
    " 12:30 ",
    "12.000:05",
    "12:60",
    "-3",
    "-3:30",
    "3:-30",
    "12m5s",
    "--:--",
    "",
    " ",
    ":30",
    "1:2:3",
    "1.:30",
    "1e1",
    "１２:30",
    "12:30\n",
    "12 :30",
    "0:00",
]
_GAME_DETAILS = [
    *(
        make_game_detail(1, 10, 100 + i, min_played=minutes, pts=1)
        for i, minutes in enumerate(_MINUTES_PLAYED_VALUES)
    ),
    make_game_detail(
        1, 20, 1, player_name="Ana", pts=20, fgm=3, fga=0, start_position="g"
    ),
    make_game_detail(
        1, 20, 1, "2022-01-01", player_name="Ana", pts=None, start_position="g"
    ),
    make_game_detail(1, 20, 2, player_name="ｚ", comment_text="dnp", start_position=""),
    make_game_detail(
        1, 20, 2, player_name="😀", comment_text="xDNPx NWT", start_position=" G"
    ),
    make_game_detail(1, 30, 2, player_name="", comment_text="DND"),
    make_game_detail(1, None, 3, player_name="Bo", pts=4),
    *[make_game_detail(1, 10, None, player_name="Bo", pts=4)] * 2,
    make_game_detail(1, None, None),
    make_game_detail(2, 10, 4, player_name="Bo", pts=5),
    make_game_detail(3, 10, 4, "2023-01-01", player_name="Bo", pts=6),
    make_game_detail(2, 10, 5, "2018-01-01", player_name="bo"),
    make_game_detail(4, 10, 5, "2023-01-01", player_name="Bo"),
    make_game_detail(2, 20, 6, "2023-01-01", pts=9),
    make_game_detail(2, 20, 6, "2023-01-01", pts=2),
    make_game_detail(2, 20, 6, "2018-01-01", pts=7),
    # An absence streak split in two by a same-day appearance for another team.
    make_game_detail(1, 10, 7, comment_text="DNP"),
    make_game_detail(5, 10, 7, comment_text="DND NWT"),
    make_game_detail(5, 20, 7, pts=3),
    make_game_detail(5, 30, 7, comment_text="NWT"),
    make_game_detail(6, 10, 7, comment_text="DNP", min_played="5"),
    make_game_detail(7, 10, 8, player_name="", pts=1),
    make_game_detail(7, 10, 8, "2022-06-01", player_name="", pts=1),
    make_game_detail(9, 10, 1, player_name="Ana", pts=1),
]

_PLAYER_SEASONS = [
    *[report("Ana", 1996, 99.0, gp=80, height="6-9", college="North")] * 3,
    report("Ana", 1997, 20.0, gp=0, height="6-10", college=None),
    report("Ana", 1998, 15.0, height="6-10", college="North"),
    report("Ana", 2001, None, gp=5, college=""),
    report("Ana", 2002, 10.0, gp=15),
    report("Ana", 2021, 20.5, on="2022-08-01", gp=20),
    report("Ana", 2022, None, gp=99),
    report("Ana ", 1996, 99.0, gp=0, draft_year="1900"),
    report("", 1999, 0.0),
    report("", 2000, 8.0),
    report("null", 1993, 30.0, height="7-9"),
    report("Bo", 1995, 30.0),
    report("Bo", 1998, 5.0),
    report("Bo", 2023, 30.0, country="Zed"),
    report("Cy", 2023, 1.0),
    report("ｚ", 2022, 16.0),
    report("😀", 1994, 1.0, on="2023-01-01"),
    report("😀", 2010, 11.0),
    report("😀", 2011, 11.0, on="2023-01-01"),
    report("😀", 2012, 11.0),
]

EDGE_CASE_ROWS = {
    "site_events": _HITS,
    "text_events": [
        {"line_id": -i, "user_id": user_id, "event_time": event_time}
        for i, (user_id, event_time) in enumerate(_TEXT_FIELDS)
    ],
    "games": _GAMES,
    "game_details": _GAME_DETAILS,
    "player_seasons": _PLAYER_SEASONS,
    "erasure_requests": erasure_requests(
        *[(MAX_BIGINT, date(2023, 2, 28))] * 2,
        (5, date(2023, 3, 1)),
        (None, date(2023, 1, 1))
    ),
}
