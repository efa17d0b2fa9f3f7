"""Default settings shared by the workloads. Each can be overridden by an argument wherever it is used."""

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
CHURN_DAYS = 180
