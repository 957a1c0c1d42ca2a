lower($strip($0))
