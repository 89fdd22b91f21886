"""Subfolder names under a deployment's base folder."""

RAW = "raw"
QUARANTINE = "quarantine"
PROCESSED = "processed"
VESSEL_DAYS = "vessel_days"
AGGREGATED = "aggregated"
QUALITY = "quality"
MODELS = "models"
SCORES = "scores"
MONTHLY_SCORES = "monthly_scores"
ANOMALIES = "anomalies"
