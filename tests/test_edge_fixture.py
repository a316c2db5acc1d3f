"""A hand-made rental world where inner and left joins, keys and ids, open rentals and
holidays all give different answers."""

import datetime as dt

import pytest

from starhouse.plans import reports
from starhouse.plans.direct_load import direct_star
from starhouse.plans.staged_load import clean_inputs, staged_dim_customer, staged_dim_date, staged_dim_film, staged_fact

T0 = dt.datetime(2005, 1, 1)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


RENTALS = [
    (1, "2005-05-28 10:00:00", 1, 1, "2005-05-30 09:00:00"),   # Saturday to a holiday
    (2, "2005-05-28 23:59:59", 3, 5, None),                    # open; film with two categories
    (3, "2005-07-04 12:00:00", 2, 5, "2005-07-05 12:00:00"),   # namesake; id gap
    (4, "2005-07-04 13:00:00", 1, 2, "2005-07-05 13:00:00"),   # broken geography
    (5, "2005-07-05 08:00:00", 4, 1, "2005-07-06 08:00:00"),   # film without category
    (6, "2005-07-05 09:00:00", 99, 1, "2005-07-06 09:00:00"),  # unknown copy
    (7, "2005-07-05 10:00:00", 1, 77, "2005-07-06 10:00:00"),  # unknown customer
]


@pytest.fixture(scope="module")
def tables(spark):
    mk = spark.createDataFrame
    return {
        "countries": mk([(1, "Colombia", T0)], "country_id long, country string, last_update timestamp_ntz"),
        "cities": mk([(1, "Bogotá", 1, T0), (2, "Ghost", 9, T0)],
                     "city_id long, city string, country_id long, last_update timestamp_ntz"),
        "addresses": mk([(1, "1 Main St", 1, T0), (2, "2 Side St", 2, T0)],
                        "address_id long, address string, city_id long, last_update timestamp_ntz"),
        "customers": mk([(1, 1, "ANA", "DIAZ", "a@example.com", 1, 1, T0, T0),
                         (2, 1, "BO", "LI", None, 2, 1, T0, T0),
                         (5, 1, "ANA", "DIAZ", "c@example.com", 1, 1, T0, T0)],
                        "customer_id long, store_id long, first_name string, last_name string, email string, "
                        "address_id long, active int, create_date timestamp_ntz, last_update timestamp_ntz"),
        "languages": mk([(1, "English", T0)], "language_id long, name string, last_update timestamp_ntz"),
        "categories": mk([(1, "Action", T0), (2, "Drama", T0)],
                         "category_id long, name string, last_update timestamp_ntz"),
        "films": mk([(i, t, None, 2005, 1, T0) for i, t in ((1, "ALPHA"), (2, "BETA"), (3, "GAMMA"))],
                    "film_id long, title string, description string, release_year int, language_id long, "
                    "last_update timestamp_ntz"),
        "film_categories": mk([(1, 1, T0), (2, 1, T0), (2, 2, T0)],
                              "film_id long, category_id long, last_update timestamp_ntz"),
        "inventory": mk([(1, 1, 1, T0), (2, 1, 1, T0), (3, 2, 1, T0), (4, 3, 1, T0)],
                        "inventory_id long, film_id long, store_id long, last_update timestamp_ntz"),
        "rentals": mk([(i, ts(a), inv, c, ts(b), 1, T0) for i, a, inv, c, b in RENTALS],
                      "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                      "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"),
        "landed_rentals": mk([(str(i), a, str(inv), str(c), b, "1", "2005-08-01 00:00:00") for i, a, inv, c, b in RENTALS],
                             "rental_id string, rental_date string, inventory_id string, customer_id string, "
                             "return_date string, staff_id string, last_update string"),
    }


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_direct_load_reports(tables):
    star = direct_star(tables)
    fact, dim_customer = star["fact_rentals"], star["dim_customer"]
    assert _rows(dim_customer.select("customer_key", "customer_id")) == [(1, 1), (2, 5)]
    assert star["dim_date"].count() == 5
    assert _rows(star["dim_film"].select("title", "category")) == [("ALPHA", "Action"), ("BETA", "Drama")]
    assert _rows(reports.rentals_per_customer(fact)) == [(1, 1), (2, 2)]
    assert _rows(reports.rentals_per_date(fact)) == [(dt.date(2005, 5, 28), 2), (dt.date(2005, 7, 4), 1)]
    assert _rows(reports.rentals_per_weekday(fact, star["dim_date"])) == [("Monday", 1), ("Saturday", 2)]
    assert _rows(reports.rentals_per_category(fact, star["dim_film"])) == [("Action", 2), ("Drama", 1)]
    top = [tuple(r) for r in reports.top_customers(fact, dim_customer).collect()]
    assert top == [("ANA DIAZ", 2), ("ANA DIAZ", 1)]
    assert _rows(fact.select("rental_key", "rental_id")) == [(1, 1), (2, 2), (3, 3)]


def test_staged_load_keeps_broken_geography_and_drops_open_rentals(tables):
    c = clean_inputs(tables)
    dim_customer = staged_dim_customer(c)
    geo = {r["customer_id"]: (r["email"], r["address"], r["city"], r["country"]) for r in dim_customer.collect()}
    assert geo == {1: ("a@example.com", "1 Main St", "Bogotá", "Colombia"),
                   2: ("", "2 Side St", "Ghost", None),
                   5: ("c@example.com", "1 Main St", "Bogotá", "Colombia")}
    dim_film = staged_dim_film(c)
    fact = staged_fact(c, dim_customer, dim_film)
    got = sorted((r["customer_name"], r["film_title"], r["rental_date"]) for r in fact.collect())
    assert got == [("ANA DIAZ", "ALPHA", dt.date(2005, 5, 28)), ("ANA DIAZ", "ALPHA", dt.date(2005, 7, 4)),
                   ("ANA DIAZ", "GAMMA", dt.date(2005, 7, 5)), ("BO LI", "ALPHA", dt.date(2005, 7, 4))]
    assert sorted(r["rental_key"] for r in fact.collect()) == [1, 2, 3, 4]
    holidays = sorted(r["date"] for r in staged_dim_date(c).where("is_holiday").collect())
    assert holidays == [dt.date(2005, 5, 30), dt.date(2005, 7, 4)]
    assert staged_dim_date(c).count() == 5
