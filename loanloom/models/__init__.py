"""Default-risk models and applicant segmentation with Spark ML."""
