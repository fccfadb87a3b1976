"""Video feature engineering, including fitted encodings, vocabularies and scaling ranges."""
