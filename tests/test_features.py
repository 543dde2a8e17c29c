from compare import assert_same

from tripfit.plans import features as P


def test_trip_features_match_sql(spark, sf_mid):
    assert_same(P.trip_features(spark, sf_mid), sf_mid, P.TRIP_FEATURES_SQL, key=["row_id"])


def test_feature_vectors_match_sql(spark, sf_mid):
    assert_same(P.feature_vectors(spark, sf_mid), sf_mid, P.FEATURE_VECTORS_SQL, key=["row_id"])


def test_haversine_match_sql(spark, sf_mid):
    assert_same(P.haversine(spark, sf_mid), sf_mid, P.HAVERSINE_SQL, key=["row_id"], rel=1e-9)


def test_manhattan_match_sql(spark, sf_mid):
    assert_same(P.manhattan_features(spark, sf_mid), sf_mid, P.MANHATTAN_FEATURES_SQL, key=["row_id"])


def test_split_and_folds_match_sql(spark, sf_mid):
    assert_same(P.train_test_split(spark, sf_mid), sf_mid, P.TRAIN_TEST_SPLIT_SQL, key=["row_id"])
    assert_same(P.kfold_split(spark, sf_mid), sf_mid, P.KFOLD_SPLIT_SQL, key=["row_id"])
    assert_same(P.random_folds(spark, sf_mid), sf_mid, P.RANDOM_FOLDS_SQL, key=["row_id"])
    assert_same(P.split_summary(spark, sf_mid), sf_mid, P.SPLIT_SUMMARY_SQL, key=["is_train", "fold"])


def test_standardize_and_summary_match_sql(spark, sf_mid):
    assert_same(P.standardize(spark, sf_mid), sf_mid, P.STANDARDIZE_SQL, key=["row_id"], rel=1e-9)
    assert_same(P.feature_summary(spark, sf_mid), sf_mid, P.FEATURE_SUMMARY_SQL, key=["feature"], rel=1e-9)
