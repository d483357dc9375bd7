"""Respondent jobs: case ids, identity resolution across consultations and resubmission detection."""
