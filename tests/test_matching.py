"""Test title matching against brute-force results and known matches. The misspelled titles are synthetic."""

import random
import string
from matinee.matching.fuzzy import fuzzy_title_match
from matinee.matching.identity import film_identity_clusters
from matinee.quality.cleaned import label_variants, with_canonical_labels
from tests.support import (
    assert_rows,
    create_films_df,
    make_movie_row,
    create_ratings_df,
)


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typo(rng, text, alphabet=string.ascii_lowercase):
    """Return the text with one character randomly inserted, deleted or replaced."""
    position = rng.randrange(len(text) + 1)
    num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
    return (
        text[:position]
        + rng.choice(alphabet) * num_inserted
        + text[position + num_deleted :]
    )


def test_fuzzy_matches_equal_brute_force(spark):
    rng, alphabet = random.Random(5), "aabé🌙"
    film_keys = {
        ("".join(rng.choices(alphabet, k=rng.randint(1, 13))), rng.randrange(4))
        for _ in range(350)
    }
    rating_keys = {
        (add_typo(rng, title, alphabet), year + rng.randint(-2, 2))
        for title, year in sorted(film_keys) * 2
    }

    expected = []
    for title, year in rating_keys - film_keys:
        candidates = [
            (film_title, film_year)
            for film_title, film_year in film_keys
            if abs(film_year - year) <= 1 and abs(len(film_title) - len(title)) <= 1
        ]
        scored = [
            (
                edit_distance(title, film_title),
                abs(film_year - year),
                film_year,
                film_title,
            )
            for film_title, film_year in candidates
        ]
        if title and (
            matches := [candidate for candidate in scored if candidate[0] <= 1]
        ):
            distance, _, best_year, best_title = min(matches)
            expected.append(
                (title, year, len(matches), best_title, best_year, distance)
            )

    films_df = create_films_df(
        spark,
        [
            make_movie_row(title=title.upper(), release_year=year)
            for title, year in film_keys
        ],
    )
    ratings_df = create_ratings_df(
        spark, [{"title": f" {title}", "year": year} for title, year in rating_keys]
    )
    assert len(expected) > 300
    assert_rows(fuzzy_title_match(films_df, ratings_df), expected)


def test_clusters_link_title_changes_and_rereleases_transitively(spark):
    def make_listing(title, year, amount, director="Ana"):
        return make_movie_row(
            title=title,
            release_year=year,
            director=director,
            production_budget=amount,
            us_box_office=amount,
        )

    # Each title appears in two years; its second listing shares its budget and box office with the next title.
    linked_rows = [
        make_listing(f"Cut {n}", 1990 + n + offset, n + offset + 1)
        for n in range(12)
        for offset in (0, 1)
    ]
    unlinked_rows = [
        make_listing("Cut 0", 1988, 0),
        make_listing("cut 0", 1990, 1, director="Bo"),
        make_listing("Other", 1990, 0),
    ]
    clusters_df = film_identity_clusters(
        create_films_df(spark, linked_rows + unlinked_rows)
    )
    assert_rows(
        clusters_df,
        [
            (film["title"], film["release_year"], "Cut 0", 1990, 24)
            for film in linked_rows
        ]
        + [
            (
                film["title"],
                film["release_year"],
                film["title"],
                film["release_year"],
                1,
            )
            for film in unlinked_rows
        ],
    )


def test_labels_use_unicode_compatibility_normalization(spark):
    names = ["Sofia", "Sofia", "Soﬁa", "ＳＯＦＩＡ", "Sofía"]
    variants_df = label_variants(
        create_films_df(spark, [make_movie_row(director=name) for name in names])
    )
    assert_rows(
        variants_df.select("spelling", "preferred"),
        [(name, "Sofia") for name in names[1:4]],
    )


def test_canonicalization_changes_only_labels_with_variants(spark):
    labels = [
        ("Drama", "Bo Li"),
        ("Drama", "bo  li"),
        ("drama ", "Bo Li"),
        ("War", None),
        (" ", " "),
    ]
    films_df = create_films_df(
        spark,
        [make_movie_row(genre=genre, director=director) for genre, director in labels],
    )
    assert_rows(
        with_canonical_labels(films_df).select("genre", "director"),
        [labels[0]] * 3 + labels[3:],
    )
