FROM overall_advice
