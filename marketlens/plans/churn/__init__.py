"""Customer churn analysis, churn prediction and customer segmentation."""
