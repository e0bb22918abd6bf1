"""Small input tables covering edge cases. All ids, names, ratings and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
USERS = [*range(1, 45), 2**32 + 1, 2**33 + 1, 0, -7, LARGEST_ID, SMALLEST_ID]
MOVIES = [*range(1, 40), 4499, 4500, 9210, 9211, 13367, 13368, 17770, 17771, 2**40, -3]
ARTISTS = [*range(1, 76), 2**35, -2, LARGEST_ID]
LISTENERS = [*range(1, 72), 2**32 + 1, -5, LARGEST_ID]
ARMS = ["control", "treatment"] * 4 + ["staff", None]
BOMBED_MOVIE, BOMBED_ON = 2, date(2004, 2, 29)

# This gap between line numbers puts a block's header and its data lines in different chunks of a file.
LINE_STEP = 30_000


def build():
    """Return all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(7)
    ratings = movie_ratings(rng)
    return {
        "movie_ratings": ratings,
        "holdout_pairs": holdout_pairs(rng, ratings),
        "rating_feed": rating_feed(rng, ratings),
        "rating_lines": rating_lines(rng),
        "request_lines": request_lines(),
        "title_lines": title_lines(),
        "genre_lines": genre_lines(rng),
        "artist_plays": artist_plays(rng),
        "artist_lines": artist_lines(),
        "artist_tags": artist_tags(rng),
        "sweep_reports": sweep_reports(),
        "experiment_listeners": [
            (listener, rng.choice(ARMS)) for listener in LISTENERS
        ],
        "experiment_events": experiment_events(rng),
    }


def movie_ratings(rng):
    rows = []
    for user in USERS:
        start = date(2003, 1, 1) + timedelta(rng.randrange(300))
        for movie in [
            1,
            *rng.sample(MOVIES[1:], rng.choice([0, 2, 8, 9, 10, 19, 29, 35, 44, 47])),
        ]:
            rating = min(5, max(1, round(rng.gauss(2 + movie % 3 + user % 2, 1))))
            rows.append(
                (
                    movie,
                    user,
                    rating,
                    start + timedelta(rng.choice([0, 0, 1, 29, 30, 200])),
                )
            )
    rows += rng.sample(rows, 40)
    for i, (movie, user, rating, day) in enumerate(rows[::25]):
        rows.append((movie, user, 6 - rating, day + timedelta(i % 2)))
    rows += [(BOMBED_MOVIE, 1000 + i, 1 if i < 10 else 3, BOMBED_ON) for i in range(12)]
    rows += [
        (3, 1000, 4, BOMBED_ON - timedelta(7)),
        (3, 1001, 4, BOMBED_ON - timedelta(8)),
    ]
    rows += [(1, 1, rating, date(2006, 1, 1)) for rating in (-128, -1, 0, 6, 127)]
    rows += [(1, 2, 5, None), (77, 77, 0, None)]
    rows += [
        (5, 2000, 2, date(1998, 12, 31)),
        (6, 2000, 5, date(1969, 7, 20)),
        (500, 3, 4, date(2005, 5, 5)),
    ]
    rng.shuffle(rows)
    return rows


def holdout_pairs(rng, ratings):
    pairs = [row[:2] for row in rng.sample(ratings, len(ratings) // 5)]
    return pairs + pairs[:9] + [(500, 3), (BOMBED_MOVIE, 1005), (77, 77), (999, 999)]


def rating_feed(rng, ratings):
    start = datetime(2007, 1, 1)
    existing = rng.sample([row for row in ratings if row[3]], 60)
    rows = [
        (*pair, rng.randint(1, 5), day + timedelta(rng.choice([-1, 0, 1])))
        for *pair, _, day in existing * 2
    ]
    rows += [
        (
            rng.choice([1, 600]),
            rng.choice([3000, 3001, 4]),
            rng.randint(1, 5),
            start.date(),
        )
        for _ in range(20)
    ]
    rows += [
        (None, 1, 3, start.date()),
        (1, None, 3, start.date()),
        (1, 1, None, start.date()),
        (1, 1, 3, None),
    ]
    rows += [(1, 1, 0, start.date()), (7, 3002, 2, date(1998, 1, 1))]
    rows = [(*row, start + timedelta(hours=360 * rng.randrange(6))) for row in rows]
    spike_time = datetime(2007, 1, 31, 23, 59, 59, 999999)
    rows += [(9, 4000 + i, 1, spike_time.date(), spike_time) for i in range(10)]
    rows += [
        (9, 4100 + i, 4, spike_time.date(), datetime(2007, 2, 1, 6)) for i in range(10)
    ]
    feed = [(feed_id, *row) for feed_id, row in enumerate(rows)]
    return feed + feed[::7]


def _number_lines(files, step=1):
    return [
        (name, 1 + i * step, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ][::-1]


def rating_lines(rng):
    invalid = [
        "1,6,2005-01-01",
        "1,3.0,2005-01-01",
        "1,3,2005-02-29",
        "1,3,2005-1-1",
        "١,3,2005-01-01",
    ]
    invalid += ["1,3", "", " \t\r", "1,3,2005-01-01\f", "1:3"]
    invalid += [
        "1,3,2005-01-01,",
        "1, 3,2005-01-01",
        "+1,3,2005-01-01",
        f"{'9' * 19},3,2005-01-01",
        "x" * 5000,
    ]
    blocks = []
    for movie in (1, 2, 3, 1):
        blocks += [
            f"{movie}:",
            *(
                f"{user},{rng.randint(1, 5)},2005-0{rng.randint(1, 9)}-15"
                for user in range(1, 9)
            ),
        ]
    longest_id_line = f"\t{'9' * 18},5,2004-02-29 \r"
    bad_headers = ["7 :", "5,5,2005-01-01", ":", "-1:", "6,1,2005-01-01"]
    files = {
        "ratings b.txt": blocks,
        "ratings_a.txt": [
            "7,3,2005-01-01",
            " 007:\r",
            longest_id_line,
            *invalid,
            "2,1,2005-01-01",
            "8:",
        ],
        "Ratings_ü.txt": ["3,3,2005-01-01", "7:", "4,4,2005-01-01", *bad_headers],
        "headers_only.txt": ["5:", "6:"],
    }
    return _number_lines(files, LINE_STEP)


def request_lines():
    requests = [
        "1,2006-01-01",
        "1:",
        "1,2006-01-01",
        "1,2006-01-01",
        "01:",
        " 2,1990-01-01\r",
        "3",
        "3,2006-13-01",
        "",
    ]
    requests += ["99999:", "3,2003-06-01", "77777,2003-06-01", "x:", "4,2003-06-01"]
    requests += ["5:", "1:", "4294967297,2003-06-01"]
    files = {
        "requests_1.txt": requests,
        "Holdout ä/..~1.txt": ["2:", "5", "5,2003-03-03"],
        "requests_none.txt": ["4:"],
        "holdout_1.txt": ["9", "1:", "1", "1", "2,2005-01-01", "3:", "004", "::", "5"],
    }
    return _number_lines(files, LINE_STEP)


def _encode_lines(lines):
    return [(i + 1, line.encode("iso-8859-1")) for i, line in enumerate(lines)]


def title_lines():
    lines = [f"{movie},{1990 + movie},Film {movie}" for movie in range(8, 36)]
    lines += [
        "1,1999,Wrong",
        ' 1,2001,"Café",  Noir!\t\r',
        "2,NULL,No\xa0Year",
        "3,19??,",
    ]
    lines += ["4,2001,2001 (1968)", "5,1995,8½"]
    lines += [
        "6,2001,Café Noir",
        "7,2001,Cafe Noir",
        "x,2000,Bad id",
        "40,2000",
        "",
        f"{2**40},,no year",
    ]
    return _encode_lines(lines)


def genre_lines(rng):
    def make_line(title, flags=None):
        return "|".join(
            [
                "0",
                title,
                "",
                "",
                "",
                *(flags or (str(int(rng.random() < 0.15)) for _ in range(19))),
            ]
        )

    lines = [
        make_line(f"FILM  {movie} ({1990 + movie})") for movie in [*range(8, 30), 8]
    ]
    lines += [
        make_line("CAFÉ NOIR (2001)\xa0") + "\r\r",
        make_line("No Year") + "|more",
    ]
    lines += [make_line("?!"), make_line("8½ (1995)", "0" * 19)]
    lines += [
        make_line("2001 (1968) (2001)"),
        make_line("Film 30 (2020) cut"),
        make_line("Film 31 (2022)"),
    ]
    lines += [
        make_line("Film 32 (2022)", "1" * 18),
        make_line("Film 33 (2023)", "y" + "0" * 18),
        "",
    ]
    return _encode_lines(lines)


def artist_plays(rng):
    rows = []
    for listener in LISTENERS:
        artists = [1, *rng.sample(ARTISTS[1:], rng.choice([2, 8, 9, 14, 20, 25, 30]))]
        rows += [
            (listener, artist, rng.choice([1, 1, 3, 40, 999, 2**33]))
            for artist in artists
        ]
    rows += [(200 + i, artist, 7) for i in range(3) for artist in range(1, 13)]
    rows += [(300, artist, 5) for artist in [1, *range(900, 909)]] + [
        (301, artist, 5) for artist in range(900, 912)
    ]
    rows += [(302, artist, 2) for artist in ARTISTS]
    return rows + rows[::20] + [(1, 2, None), (1, 3, 0), (1, 1, -1), (400, 1, None)]


def artist_lines():
    header = "id\tname\turl\tpictureURL"
    valid_lines = [f"{artist}\tArtist {artist}\tu\tp" for artist in range(1, 70)]
    files = {
        "artists_a.dat": [header, *valid_lines, "70\tToo\tmany\t\t"],
        "artists_B.dat": [header, "1\tSorts earlier", "71"],
        "artists_b.dat": [
            header,
            '2\t "Björk" \r',
            "03\t\tu",
            "4x\tBad id",
            f"{2**35}\tBig",
            "",
        ],
    }
    return [
        (name, line_no, line.encode("iso-8859-1"))
        for name, line_no, line in _number_lines(files)
    ]


def artist_tags(rng):
    artists = [*ARTISTS[::2], 900, 950]
    tags = [1, 1, 1, 2, 3, 4, 5, 2**40, None]
    rows = [
        (
            rng.randrange(6),
            rng.choice(artists),
            rng.choice(tags),
            date(2005, 1, rng.randint(1, 2)),
        )
        for _ in range(160)
    ]
    return rows + [(*row[:3], None) for row in rows[:10]]


def sweep_reports():
    def make_trial(rank, reg_param, rmse):
        return {"rank": rank, "regParam": reg_param, "rmse": rmse}

    sweep = [
        make_trial(20, 0.1, None),
        make_trial(20, 0.1, 0.91),
        make_trial(40, 1, 0.91),
        make_trial(20, 0.1, 0.5),
    ]
    sweep += [make_trial("40", 0.2, 0.1), 7]
    valid = {
        "best_als_cfg": make_trial(40, 0.05, 0.903542),
        "als_sweep": sweep,
        "probe": {"residual_alone": {"rmse": 1}},
    }
    mistyped = {"best_als_cfg": make_trial(None, "0.1", True), "als_sweep": {}}
    mistyped |= {"Probe": valid["probe"], "probe": {"blend": 1}}
    texts = [
        json.dumps(valid),
        json.dumps(valid, indent=2) + "\n",
        json.dumps(mistyped),
        "{}",
        json.dumps(valid)[:-1],
    ]
    texts += [
        json.dumps([valid]),
        json.dumps(valid) + " x",
        "{},{}",
        "null",
        "",
        "{'als_sweep': []}",
    ]
    texts += [
        '{"als_sweep": [{"rank": 40, "regParam": 1e0, "rmse": 9.1e-1}], "probe": {"blend": {"rmse": 0.88888}}}'
    ]
    return [(i, ["time", None, "Time"][i % 3], text) for i, text in enumerate(texts)]


def experiment_events(rng):
    actions = ["served"] * 3 + ["click", "play", "skip", "like", None]
    timestamps = [
        datetime(2007, 1, 8) + timedelta(days) for days in (0, 0, 1, 2, 6, 7, 8)
    ]
    choices = (
        [*LISTENERS, 999, None],
        [1, 2, 2**40, None],
        [1, 2, LARGEST_ID, None],
        actions,
        timestamps,
    )
    rows = [(event_id, *map(rng.choice, choices)) for event_id in range(2_000)]
    return rows + rows[::9]
