"""Decision trees and logistic regression: fitting, scoring and inspection."""
