"""Additional admission plan analytics by province, university and major."""
