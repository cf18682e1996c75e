"""Finding people registered twice, on names made up for the test."""

import random

from tillhouse.operators.linkage import linkage_shares, probable_same_customer

SCHEMA = "customer_id string, first_name string, last_name string, email string, phone string, city string, registration_date string"


def people(n):
    rng = random.Random(9)
    name = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tas", "vu", "bel", "dor"]) for _ in range(rng.randint(2, 4))).title()
    rows = []
    for i in range(n):
        first, last = name(), name()
        day = f"2024-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        rows.append((str(i), first, last, f"{first}.{last}{i}@mail.example", str(rng.randint(10**9, 10**10)), rng.choice(["A", "B", "C"]), day))
    return rows


def test_misspelled_second_records_are_found_and_others_left_alone(spark):
    rows = people(1500)
    swapped = lambda text, at: text[:at] + text[at + 1] + text[at] + text[at + 2 :]
    second = [
        (str(10_000 + i), first.upper(), last[:-1] + "x", email[:3] + email[4:], None, city, day) if i % 2
        else (str(10_000 + i), swapped(first, 1), last, email.replace("@mail", "@post"), phone, city, None)
        for i, (_, first, last, email, phone, city, day) in enumerate(rows[:150])
    ]
    odd = [("20000", None, None, None, None, None, None), ("20001", "", " ", "", "", "", ""), (None, *rows[0][1:]), rows[5]]
    customers = spark.createDataFrame(rows + second + odd, SCHEMA)
    found = probable_same_customer(customers)
    known = spark.createDataFrame([(str(i), str(10_000 + i)) for i in range(150)], "customer_id string, other_id string")
    shares = linkage_shares(found, known, customers).first()
    assert shares["found_of_known"] >= 0.95 and shares["known_of_found"] >= 0.95
    assert all(0.5 < r["probability"] <= 1 and int(r["customer_id"]) < int(r["other_id"]) for r in found.collect())
    assert probable_same_customer(customers.limit(0)).count() == 0
