"""Test that scoring all flag combinations at once matches scoring each one separately."""

import pytest
from pyspark.sql import functions as F

from forecourt.models import datasets, trees
from forecourt.models.mixes import predict_flag_combinations

FLAGS = ("premium", "direct")


@pytest.mark.parametrize(
    ("learner", "depth"), [(trees.FOREST_CLASSIFIER, 8), (trees.BOOSTED_CLASSIFIER, 1)]
)
def test_flag_combinations_match_individual_predictions_exactly(spark, learner, depth):
    columns = [
        "sin(id) AS x",
        "int(id % 2) AS direct",
        "int(id % 3 = 0) AS premium",
        "string(id % 5) AS model",
    ]
    train_df = spark.range(600).selectExpr(
        "id", *columns, "int(x + premium - direct + id % 5 + cos(7 * id) > 2) AS y"
    )
    dataset = datasets.prepare_dataset(
        train_df, datasets.Task("y", ("direct", "x", "premium"), ("model",))
    )
    model = trees.fit_trees(dataset, trees.TreeSettings(learner, trees=5, depth=depth))
    input_df = train_df.selectExpr(
        "id", "if(id = 1, NULL, x) AS x", "if(id = 2, 'unseen', model) AS model"
    )

    predictions_df = predict_flag_combinations(model, input_df, FLAGS)
    exploded_df = input_df
    for flag in FLAGS:
        exploded_df = exploded_df.withColumn(flag, F.explode(F.lit([0, 1])))
    assert sorted(predictions_df.collect()) == sorted(
        model.predict(exploded_df).collect()
    )
    assert {row.id for row in predictions_df.where("predicted IS NULL").collect()} == {
        1,
        2,
    }
    if learner == trees.FOREST_CLASSIFIER:
        plan = predictions_df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1 and plan.index(
            "Generate"
        ) < plan.index("ArrowEvalPython")
