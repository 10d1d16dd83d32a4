"""Power analysis from event history: minimum detectable effects and required sample sizes.

Each simulated arm member is assigned the total views of a random historical user and,
independently, the click-through rate of a random historical user-day. Their likes are
Binomial(views, rate).
"""
