['Early Morning', 'Morning', 'Afternoon', 'Evening', 'Night', 'Late Night'][$0]
