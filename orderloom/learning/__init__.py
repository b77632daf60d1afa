"""Models for prediction, recommendation, segmentation and anomaly detection.

Prediction jobs train on rows before a cutoff date and score rows on or after it. Their output includes the actual
values alongside the predictions, so it can be used directly to evaluate the model.
"""

from orderloom.learning.anomalies import payment_anomalies
from orderloom.learning.churn import customer_churn_model
from orderloom.learning.complaints import complaint_topics
from orderloom.learning.delivery_time import delivery_time_model
from orderloom.learning.demand import demand_forecast
from orderloom.learning.ratings import rating_prediction
from orderloom.learning.recommendations import product_recommendations
from orderloom.learning.return_risk import return_risk_model
from orderloom.learning.segments import customer_segments
from orderloom.learning.sentiment import review_sentiment_model

__all__ = [
    "complaint_topics",
    "customer_churn_model",
    "customer_segments",
    "delivery_time_model",
    "demand_forecast",
    "payment_anomalies",
    "product_recommendations",
    "rating_prediction",
    "return_risk_model",
    "review_sentiment_model",
]
