"""DataFrame -> DataFrame operators: cleaning, reports, the delay classifier, tuning and monthly views."""
