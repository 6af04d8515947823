"""Reading, conforming and publishing the daily exports."""
