import hypothesis

# Disable deadlines: the first example includes import time, and a busy Spark session can delay any other.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")
