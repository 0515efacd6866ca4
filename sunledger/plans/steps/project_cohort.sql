FROM area_cohort
