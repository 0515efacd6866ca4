SELECT avg_uv FROM overall_advice
