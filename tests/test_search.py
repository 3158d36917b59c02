"""The stored word index of reviews."""

from reviewlens.plans import search


def test_places_name_reviews_by_number(spark, data_root, tmp_path):
    search.index_reviews(spark, f"{data_root}/odd", str(tmp_path))
    places = spark.read.parquet(f"{tmp_path}/places")
    assert dict(places.dtypes) == {"word": "string", "review": "bigint", "length": "int", "repeats": "int"}
    reviews = spark.read.parquet(f"{tmp_path}/reviews").collect()
    known = {(r["review"], w, len(r["words"]), r["words"].count(w)) for r in reviews for w in r["words"]}
    assert {(p["review"], p["word"], p["length"], p["repeats"]) for p in places.collect()} == known
    assert places.count() == len(known)
