"""Predict product lines missing from the CRM, using each product's name tokens and category."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN

TEST_SPLIT_MODULUS = 5
# Number of hash buckets per distinct term, sized to keep collisions rare.
FEATURES_PER_TERM = 32
REGULARIZATION = 0.03
# Training stops when the relative change in loss falls below this, regardless of the iteration count.
TOLERANCE = 1e-4
_MAX_INT32 = 2**31 - 1


def infer_product_line(products: DataFrame) -> DataFrame:
    """Return a `predicted_line` for every row of the product dimension, with its dataset split as `role`.

    Rows without a product line are `unlabelled`. Of the others, every fifth key is held out as `test`, so accuracy
    can be computed from the output. The rest form the `train` set for a multinomial logistic regression.
    """
    product_line = F.col("product_line")
    split = (
        F.when(product_line == UNKNOWN, "unlabelled")
        .when(F.col("product_key") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    terms = F.array_append(
        tokens, F.concat_ws(":", F.lit("category"), F.upper(F.trim("category_id")))
    )
    tokenized = products.withColumns({"role": split, "terms": terms})
    num_features = FEATURES_PER_TERM * max(
        1, tokenized.select(F.explode("terms")).distinct().count()
    )
    df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(tokenized)

    training_data = df.filter("role = 'train'")
    labels = sorted(
        row[0] for row in training_data.select(product_line).distinct().collect()
    )
    if len(labels) > 1:
        labelled = training_data.withColumn(
            "label", F.array_position(F.lit(labels), product_line) - 1
        )
        estimator = LogisticRegression(
            regParam=REGULARIZATION,
            tol=TOLERANCE,
            maxIter=_MAX_INT32,
            family="multinomial",
        )
        model = estimator.fit(labelled)
        df = model.transform(df)
        predicted_line = F.get(F.lit(labels), F.col("prediction").cast("int"))
    else:
        predicted_line = F.lit(labels[0] if labels else None).cast("string")
    return df.select(
        "product_key",
        "product_number",
        product_line,
        "role",
        predicted_line.alias("predicted_line"),
    )
